"""Intermediate results and files in the shared folder of a session."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from marquee.session import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new table in the shared folder and read it back.

    Later steps start from the table, so a lost executor doesn't cost the work before it.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder's URI or path, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_new_file(folder: str, suffix: str, data: bytes) -> str:
    """Write ``data`` to a file with a name of its own and return the name.

    A task that runs again writes another file. Readers only open files that a finished task
    has listed, so what a lost attempt left behind is never read.
    """
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return name
