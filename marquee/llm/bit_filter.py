"""Leave out rows before a join that can't find a partner."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import unused

BITS = 1 << 26


def perhaps_in(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``wanted``, and a few others.

    Each wanted id sets one of ``BITS`` bits; documents whose bit is not set go. The bits take
    8 MB however many ids there are; with very many, more documents just stay for the join.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    words = wanted.select(bit.alias("bit")).groupBy(
        F.shiftright("bit", 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    sent = documents.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(batch.num_columns - 1).to_numpy()
            found = sent.value[asked >> 3] >> (asked & 7).astype(np.uint8) & 1
            kept = pc.indices_nonzero(pa.array(found))
            yield batch.select(range(batch.num_columns - 1)).take(kept)

    return documents.withColumn(unused(documents, "bit"), bit).mapInArrow(run, documents.schema)
