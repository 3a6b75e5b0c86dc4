"""Feature stages: vocabularies, rule stages, one-hot encoding and assembly."""

from marquee.features.stages import BinaryLabel, ValueSetClassifier
from marquee.features.vocabulary import fit_vocabularies, vocabulary_rows

__all__ = ["BinaryLabel", "ValueSetClassifier", "fit_vocabularies", "vocabulary_rows"]
