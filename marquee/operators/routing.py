"""Route checked rows: failures to a quarantine table, the rest passed on unchanged.

The check runs once: every row is written in one pass into a folder partitioned by
``outcome`` (``passed`` or ``quarantined``), and each side is read back from its
partition, so neither side recomputes the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME = "outcome"


def route_checked(checked: DataFrame, path: str, reason_col: str = "reason",
                  quarantine_columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write ``checked`` rows by outcome under ``path``; return (passed, quarantined).

    A row is quarantined when ``reason_col`` is not null. Passed rows come back with
    their original columns; quarantined rows with ``quarantine_columns`` (default:
    all columns, reason included).
    """
    outcome = F.when(F.col(reason_col).isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    checked.withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).parquet(path)
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in checked.schema)
    stored = checked.sparkSession.read.schema(f"{ddl}, {OUTCOME} STRING").parquet(path)
    originals = [c for c in checked.columns if c != reason_col]
    passed = stored.where(F.col(OUTCOME) == "passed").select(*originals)
    failing = stored.where(F.col(OUTCOME) == "quarantined").select(
        *(quarantine_columns or checked.columns))
    return passed, failing
