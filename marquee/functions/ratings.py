"""The rating rule: content rating code to rating class and kid-safe label.

Classes: 0 is for kids, 1 for most viewers, 2 for everything else (adult codes,
unrated codes, nulls and any text that is not exactly one of the codes below).
The kid-safe label is 1.0 for class 0 and 0.0 otherwise. Comparison is exact:
``tv-y`` or `` PG `` are not codes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating codes of class 0, suitable for kids.
KIDS_RATINGS = ("G", "TV-G", "TV-Y", "TV-Y7", "TV-Y7-FV")
# Rating codes of class 1, suitable for most viewers.
MOST_VIEWERS_RATINGS = ("PG", "PG-13", "TV-PG", "TV-14")

# The original rule on positions of the rating vocabulary, kept for parity with
# stages saved that way: positions of class 0, then of class 1.
KIDS_RATING_POSITIONS = (1.0, 6.0, 8.0, 9.0, 11.0)
MOST_VIEWERS_RATING_POSITIONS = (0.0, 2.0, 4.0, 12.0)


def rating_class(value: Column, first: Iterable = KIDS_RATINGS,
                 second: Iterable = MOST_VIEWERS_RATINGS) -> Column:
    """0.0 when ``value`` is in ``first``, else 1.0 when in ``second``, else 2.0; never null."""
    return (F.when(value.isin(list(first)), F.lit(0.0))
            .when(value.isin(list(second)), F.lit(1.0))
            .otherwise(F.lit(2.0)))


def kid_safe_label(value: Column, kids: Iterable = KIDS_RATINGS) -> Column:
    """1.0 when the rating is exactly a kids code, else 0.0 (null included)."""
    return F.when(value.isin(list(kids)), F.lit(1.0)).otherwise(F.lit(0.0))
