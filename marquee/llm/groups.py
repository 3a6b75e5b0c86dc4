"""Link the members of groups of any size, comparing them in bounded pieces.

A group that is too large for one task is dealt into blocks, and some of its members, its
representatives, go to every block. Members of a group of similar things hang together through
these, so comparing each block within itself is nearly enough, and work grows with the group, not
with its square.

The rest is settled exactly. Where a group's members are still apart, all that lie outside its
largest connected part are compared with every block. So any two members have either been
compared, or were known to hang together. Inside a piece, tasks report only which members hang
together, never every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.storage import stored

#: Members of a large group that are compared with all others.
REPRESENTATIVES = 16
_TURNS = 1 << 40


def block_count(rows: int, load: Column | None = None, load_limit: int = 1) -> Column:
    """Blocks for a group so that each has about ``rows`` members and ``load_limit`` of load."""
    blocks = F.ceil(F.count("*") / F.lit(rows))
    if load is not None:
        blocks = F.greatest(blocks, F.ceil(F.sum(load) / F.lit(load_limit)))
    return blocks.cast("int")


def _in_cells(rows: DataFrame, group: str, member: str, attached: DataFrame) -> DataFrame:
    """Rows of one cell (``group``, ``low``, ``high``) in a row, with the attached columns.

    No cell spans two partitions. In every cell, members come in the order of ``_turn``, so that
    cells tie their members to the same ones.
    """
    return rows.join(attached, member).repartition(group, "low", "high").sortWithinPartitions(
        group, "low", "high", _turn(member))


def _turn(member: str) -> Column:
    """A number from 0 up to ``_TURNS`` drawn for each member; the lowest represent their groups."""
    return F.pmod(F.xxhash64(member, F.lit(1)), F.lit(_TURNS))


def connected_within(members: DataFrame, group: str, member: str, blocks: Column,
                     attached: DataFrame, link: Callable, rows: int) -> DataFrame:
    """Members of the same group that ``link`` ties together: ``node`` and ``lowest``.

    ``members`` has the columns ``group`` and ``member``; ``blocks`` is an aggregate that gives the
    blocks of a group, and ``rows`` how many members a block should have. ``attached`` has the
    columns that are compared, for each ``member``. ``link`` maps batches of sorted cells to pairs
    of members. See ``connected_components`` for the result.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("members"), blocks.alias("blocks"))
    dealt = members.join(sizes.where("members > 1"), group).withColumn(
        "own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    represents = _turn(member) * F.col("members").cast("double") < REPRESENTATIVES * _TURNS
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = dealt.select(group, member, F.lit(0).alias("high"), F.explode(
        F.when(represents, all_blocks).otherwise(F.array("own"))).alias("low"))
    connected = connected_components(
        _in_cells(first, group, member, attached).mapInArrow(link, "a long, b long"))

    large = stored(dealt.where("blocks > 1").select(group, member, "blocks", "own"), "large-groups")
    parts = large.join(connected.toDF(member, "part"), member, "left").withColumn(
        "part", F.coalesce("part", member))
    counts = parts.groupBy(group, "part").agg(F.count("*").alias("n"))
    apart = counts.groupBy(group).agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"),
        (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    apart = stored(apart, "groups-apart")
    if not apart.limit(1).count():
        return connected
    parts = parts.join(apart, group).withColumn(
        "other_blocks", F.ceil(F.col("others") / rows).cast("int"))
    every = parts.select(group, member, F.col("own").alias("low"), F.explode(
        F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("high"))
    others = parts.where("part <> largest").select(
        group, member, F.explode(all_blocks).alias("low"),
        F.pmod(F.xxhash64(member, F.lit(2)), "other_blocks").cast("int").alias("high"))
    more = _in_cells(every.union(others).distinct(), group, member, attached).mapInArrow(
        link, "a long, b long")
    return connected_components(connected.union(more))


def whole_cells(batches: Iterator[pa.RecordBatch], group: str,
                rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete cells from sorted batches, with the row at which each cell begins.

    The last bound is the number of rows.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            kept.append(batch.slice(at, rows))
            table = pa.Table.from_batches(kept)
            bounds = _bounds(table, group)
            if len(bounds) > 2:
                yield table.slice(0, bounds[-2]), bounds[:-1]
                kept = table.slice(bounds[-2]).combine_chunks().to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield table, _bounds(table, group)


def _bounds(table: pa.Table, group: str) -> np.ndarray:
    changes = np.zeros(max(0, table.num_rows - 1), bool)
    for name in (group, "low", "high"):
        values = table[name].to_numpy()
        changes |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [table.num_rows]])


def lowest_connected(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the lowest item that the given links connect it with."""
    lowest = np.arange(size)
    while len(left):
        ends = np.minimum(lowest[left], lowest[right])
        np.minimum.at(lowest, lowest[left], ends)
        np.minimum.at(lowest, lowest[right], ends)
        while not np.array_equal(deeper := lowest[lowest], lowest):
            lowest = deeper
        open_ = lowest[left] != lowest[right]
        left, right = left[open_], right[open_]
    return lowest
