"""Readers with declared schemas: tables, request streams, text files and score records."""

from marquee.sources.records import decode_records, encode_records, record_key_id
from marquee.sources.tables import (
    CATALOG_DDL,
    REQUEST_STREAM_DDL,
    SCORES_DDL,
    read_table,
    table_path,
)

__all__ = [
    "CATALOG_DDL",
    "REQUEST_STREAM_DDL",
    "SCORES_DDL",
    "decode_records",
    "encode_records",
    "read_table",
    "record_key_id",
    "table_path",
]
