"""Web archives in seekable Zstandard bundles.

A bundle is a file of WARC records. Some records at a time are compressed as a frame of their
own, and a seek table at the end of the file lists the sizes of all frames. An index maps each
record identifier to its frame and its place there, so one record can be read by unpacking one frame. Any
Zstandard tool can unpack a whole bundle; the seek table is a frame that such tools skip.

Pages with the same payload are stored once: others become short revisit records.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import file_system, stored, write_new_file
from marquee.llm.tables import read_table
from marquee.session import run_folder

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 25
LEAST_SHARED = 100
ARCHIVE_DATE = "1970-01-01T00:00:00Z"

INDEX_DDL = "record_id string, bundle string, frame int, start long, size long"

# Numbers that the seekable Zstandard format prescribes.
_SKIPPED_FRAME = 0x184D2A5E
_SEEK_TABLE = 0x8F92EAB1


def _record_name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_of(name: str) -> int | None:
    number = name.strip("<>").rsplit(":", 1)[1]
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, revisit: bool) -> bytes:
    """A response record, or a revisit record that only refers to one."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else _record_name(page_id).strip("<>")
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_record_name(page_id)}", f"WARC-Date: {ARCHIVE_DATE}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """Page, payload size and digest, type and reference of a record.

    The digest of a response is worked out from its payload, that of a revisit is the stated one.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"page_id": _page_of(fields["WARC-Record-ID"]),
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The last frame of a bundle: packed and unpacked size of each frame before it."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEK_TABLE)
    return struct.pack("<II", _SKIPPED_FRAME, len(entries) + len(footer)) + entries + footer


class Bundle:
    """Reads single frames of a bundle, found by its seek table."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, size = source, source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEK_TABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 8 * count)
        self._places, at = [], 0
        for packed, unpacked in struct.iter_unpack("<II", source.read(8 * count)):
            self._places.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, unpacked = self._places[number]
        self._source.seek(at)
        return zstandard.ZstdDecompressor().decompress(self._source.read(packed), unpacked)


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    frames: list[bytes] = []
    sizes: list[tuple[int, int]] = []
    records: list[bytes] = []
    index: list[tuple[str, int, int, int]] = []
    waiting = 0

    def close_frame() -> None:
        nonlocal waiting
        data = b"".join(records)
        frames.append(packer.compress(data))
        sizes.append((len(frames[-1]), len(data)))
        records.clear()
        waiting = 0

    def close_bundle() -> pa.RecordBatch:
        if records:
            close_frame()
        name = write_new_file(folder, ".warc.zst", b"".join([*frames, seek_table(sizes)]))
        record_id, frame, start, size = (list(column) for column in zip(*index))
        done = pa.RecordBatch.from_pydict({
            "record_id": record_id, "bundle": [name] * len(index), "frame": pa.array(frame, pa.int32()),
            "start": pa.array(start, pa.int64()), "size": pa.array(size, pa.int64())})
        for part in (frames, sizes, index):
            part.clear()
        return done

    for batch in batches:
        for row in range(batch.num_rows):
            html = batch["html"][row]
            payload = html.as_buffer().to_pybytes() if html.is_valid else b""
            record = build_record(batch["page_id"][row].as_py(), batch["url"][row].as_py(), payload,
                                  batch["digest"][row].as_py(), batch["refers_to"][row].as_py(),
                                  batch["revisit"][row].as_py())
            index.append((_record_name(batch["page_id"][row].as_py()), len(frames), waiting,
                          len(record)))
            records.append(record)
            waiting += len(record)
            if waiting >= FRAME_BYTES:
                close_frame()
                if sum(packed for packed, _ in sizes) >= BUNDLE_BYTES:
                    yield close_bundle()
    if index:
        yield close_bundle()


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to bundles in ``folder``; returns the index, one row per record.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest
    ``page_id`` holds the payload and the others refer to it. Rows that repeat that id hold it
    too. A null payload counts as empty.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).alias("bytes"))
    shared = pages.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first_page"), F.count("*").alias("pages")).where("pages > 1")
    marked = pages.join(shared.drop("pages"), "digest", "left")
    revisit = F.coalesce(~F.col("first_page").eqNullSafe(F.col("page_id")) & F.col(
        "first_page").isNotNull(), F.lit(False))
    rows = marked.select("page_id", "url", "html", "digest", revisit.alias("revisit"),
                         F.col("first_page").alias("refers_to"))
    return stored(rows.mapInArrow(lambda batches: _write(folder, batches),
                                  INDEX_DDL), "warc-index")


def find_records(index: DataFrame, *page_ids: int | None) -> DataFrame:
    """The index rows of the records of some pages, for ``read_archive``.

    A revisit record only names the page that has its payload.
    """
    return index.where(F.col("record_id").isin([_record_name(page_id) for page_id in page_ids]))


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back: one row for each (see ``parse_record``)."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        opened = shown = bundle = data = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != opened:
                    bundle = Bundle(store.open_input_file(f"{path}/{row['bundle']}"))
                    opened, shown = row["bundle"], None
                if row["frame"] != shown:
                    shown, data = row["frame"], bundle.frame(row["frame"])
                rows.append(parse_record(data[row["start"] : row["start"] + row["size"]]))
            yield pa.RecordBatch.from_pylist(rows, schema)

    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to an archive and read back from it."""
    folder = run_folder(spark, "warc")
    return read_archive(write_archive(read_table(spark, data_dir, "pages"), folder), folder)
