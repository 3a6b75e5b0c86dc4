"""Stored score records: a key naming the row plus its non-key fields as text.

A record is ``(record_key, fields)`` where ``record_key`` is ``<table>:<key>`` and
``fields`` is a list of ``(field, value)`` text pairs. Table names contain colons
themselves, so the key is found by stripping the known table prefix, never by
splitting on ``:``. Numbers are parsed strictly; text values are kept exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import parse_decimal_text

KEY_DIGITS = r"^-?[0-9]+\z"


def record_key_id(record_key: Column, table: str) -> Column:
    """The key named by ``record_key`` when it is ``<table>:<decimal integer>``, else null."""
    prefix = f"{table}:"
    suffix = F.substring(record_key, len(prefix) + 1, 1 << 30)
    return F.when(record_key.startswith(prefix) & suffix.rlike(KEY_DIGITS),
                  suffix.try_cast("bigint"))


def has_field(fields: Column, name: str) -> Column:
    """True when the record carries a field called ``name``."""
    return F.exists(fields, lambda entry: entry["field"] == F.lit(name))


def field_text(fields: Column, name: str) -> Column:
    """Text of the field called ``name``; the last one wins if repeated; null when absent."""
    matching = F.filter(fields, lambda entry: entry["field"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"]


def decode_records(records: DataFrame, table: str, key: str = "show_id",
                   text_fields: Sequence[str] = ("category", "rating"),
                   number_fields: Sequence[str] = ("prediction",),
                   keep: Sequence[str] = ("batch_id", "written_at")) -> DataFrame:
    """Typed rows of the records belonging to ``table``; other records give no row.

    One row per belonging record (copies included) with the key, the ``keep``
    columns, text fields as stored and number fields parsed strictly (junk is null).
    """
    key_value = record_key_id(F.col("record_key"), table)
    columns = [key_value.alias(key)] + [F.col(c) for c in keep]
    columns += [field_text(F.col("fields"), name).alias(name) for name in text_fields]
    columns += [parse_decimal_text(field_text(F.col("fields"), name)).alias(name)
                for name in number_fields]
    return records.select(*columns).where(F.col(key).isNotNull())


def encode_records(rows: DataFrame, table: str, key: str = "show_id",
                   fields: Sequence[str] = ("category", "rating", "prediction")) -> DataFrame:
    """Records ``(record_key, fields)`` for ``rows``; a null key raises an error.

    ``fields`` lists the non-key columns in order; a null column gives no entry.
    Numbers are written in a form that reads back as the same double.
    """
    key_col = F.col(key)
    record_key = F.when(
        key_col.isNull(),
        F.raise_error(F.lit(f"cannot encode a record with a null {key}")),
    ).otherwise(F.concat(F.lit(f"{table}:"), key_col.cast("string")))
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value"))
        for name in fields
    ])
    present = F.filter(entries, lambda entry: entry["value"].isNotNull())
    return rows.select(record_key.alias("record_key"), present.alias("fields"))
