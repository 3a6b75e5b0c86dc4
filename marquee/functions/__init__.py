"""Column expressions shared by the operators and jobs."""

from marquee.functions.hashing import key_bucket, random_split_label, split_label
from marquee.functions.numbers import parse_decimal_text
from marquee.functions.ratings import (
    KIDS_RATINGS,
    MOST_VIEWERS_RATINGS,
    kid_safe_label,
    rating_class,
)

__all__ = [
    "KIDS_RATINGS",
    "MOST_VIEWERS_RATINGS",
    "key_bucket",
    "kid_safe_label",
    "parse_decimal_text",
    "random_split_label",
    "rating_class",
    "split_label",
]
