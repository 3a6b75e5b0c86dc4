"""Reproducible key-hash buckets for train/validation splits.

A bucket depends on the key alone: the MD5 digest of the key written in decimal,
its first 8 hex digits read as an unsigned integer, modulo 100. Unlike a seeded
random split, it does not change with row order, partitioning, session or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(key: Column, buckets: int = 100, seed: int | None = None) -> Column:
    """Bucket in ``0 .. buckets-1`` from the MD5 of the key's decimal text.

    A ``seed`` before the key draws other buckets, just as repeatably.
    """
    text = key.cast("string")
    if seed is not None:
        text = F.concat(F.lit(f"{seed}:"), text)
    digest_head = F.substring(F.md5(text), 1, 8)
    return (F.conv(digest_head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_label(bucket: Column, train_share: int = 80) -> Column:
    """``train`` for buckets below ``train_share``, else ``validation``."""
    return F.when(bucket < F.lit(train_share), F.lit("train")).otherwise(F.lit("validation"))


def random_split_label(seed: int, train_share: float = 0.8) -> Column:
    """``train`` for a seeded random ``train_share`` of rows, else ``validation``.

    Like a seeded random split, the draw depends on the rows' partitioning, so it is
    repeatable only over the same input files and settings; prefer ``key_bucket``.
    """
    return F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(
        F.lit("validation"))
