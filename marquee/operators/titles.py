"""Match misspelt texts to a list of right ones by edit distance.

Only the closest texts count, so those within one edit are looked for first. Such texts become equal
when each loses at most one character, so few others are compared, however large the list is.

What is left is looked up by segments. If a text of known length is cut into ``most + 1`` segments, ``most`` edits leave at least one of
them whole. So only texts that have such a segment, at a place that the edits allow, are compared.
Segments are looked up with an equality join; no pair within ``most`` edits is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import trimmed


def _segment(length: Column, number: int, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a text; later segments take what is left over."""
    size, left = F.floor(length / segments), length % segments
    longer = F.greatest(left - (segments - number), F.lit(0))
    return size * number + longer, size + F.when(left >= segments - number, 1).otherwise(0)


def _key(length: Column, number: int, text: Column, start: Column, size: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.lit(number),
                      F.substring(text, (start + 1).cast("int"), size.cast("int")))


def _keys_of_right(text: Column, most: int) -> Column:
    length = F.char_length(text)
    return F.array(*[_key(length, number, text, *_segment(length, number, most + 1))
                     for number in range(most + 1)])


def _keys_of_misspelt(text: Column, most: int) -> Column:
    """Keys under which a right text within ``most`` edits must stand, for every length it can have.

    Edits before a segment shift it by at most as many places, and those after it bound the shift
    from the other end.
    """
    keys = []
    for longer in range(-most, most + 1):
        length = F.char_length(text) + longer
        for number in range(most + 1):
            start, size = _segment(length, number, most + 1)
            for shift in range(max(-number, -longer - (most - number)),
                               min(number, -longer + (most - number)) + 1):
                at = start + shift
                fits = (length > 0) & (at >= 0) & (at + size <= F.char_length(text))
                keys.append(F.when(fits, _key(length, number, text, at, size)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _keys_within_one(text: Column) -> Column:
    """Keys of a text and of all that is left of it without one character.

    Two texts that one edit turns into each other share a key.
    """
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.char_length(text)),
        lambda place: F.xxhash64(F.concat(F.substring(text, F.lit(1), place),
                                          F.substring(text, place + 2, F.char_length(text))))))


def _closest(wrong: DataFrame, wrong_keys: Column, known: DataFrame, known_keys: Column,
             most: int) -> DataFrame:
    """``best`` of each text with a known one within ``most`` edits: the least ``distance``, the
    smallest ``show_id`` there and ``n_matches``. Only texts that share a key are compared."""
    pairs = wrong.select("text", F.explode(wrong_keys).alias("key")).join(
        known.select("*", F.explode(F.array_distinct(known_keys)).alias("key")), "key").withColumn(
        "distance", F.levenshtein("text", "known", most)).where("distance >= 0")
    closest = pairs.select("text", "known", "distance", "show_id", "n").distinct().groupBy(
        "text", "distance").agg(F.min("show_id").alias("show_id"), F.sum("n").alias("n_matches"))
    return closest.groupBy("text").agg(
        F.min(F.struct("distance", "show_id", "n_matches")).alias("best"))


def match_titles(listings: DataFrame, shows: DataFrame, most: int = 2) -> DataFrame:
    """Each listing (``listing_id``, ``title``) with the closest of the ``shows`` by title.

    Letter case and outer white space don't count. ``show_id`` is the smallest of the shows at the
    smallest ``distance`` up to ``most``, and ``n_matches`` their number. Equal texts are compared
    once, however many listings or shows have them.
    """
    text = F.lower(trimmed(F.col("title")))
    asked = listings.select("listing_id", "title", text.alias("text"))
    wrong = asked.where("text <> ''").select("text").distinct()
    known = shows.select("show_id", text.alias("known")).where("known <> ''").groupBy("known").agg(
        F.min("show_id").alias("show_id"), F.count("*").alias("n"))
    near = wrong.join(_closest(wrong, _keys_within_one(F.col("text")), known,
                               _keys_within_one(F.col("known")), min(most, 1)), "text", "left")
    if most > 1:
        far = _closest(near.where("best IS NULL"), _keys_of_misspelt(F.col("text"), most), known,
                       _keys_of_right(F.col("known"), most), most)
        near = near.join(far.withColumnRenamed("best", "farther"), "text", "left").select(
            "text", F.coalesce("best", "farther").alias("best"))
    return asked.join(near, "text", "left").select(
        "listing_id", "title", "best.show_id", "best.distance",
        F.coalesce("best.n_matches", F.lit(0).cast("long")).alias("n_matches"))
