"""Text operators in Spark on small tables that hold odd rows."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from marquee.llm import (components, decontamination, language, mixing, near_duplicates, quality,
                         secrets, token_files, warc, winnowing)
from marquee.session import run_folder

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row STRING"
LONG = " ".join(f"word{n}" for n in range(30_000))
BASE = " ".join(f"common{n}" for n in range(100))
ROWS = [
    (1, BASE, "en", "a", 1, "x"), (2, BASE + " one more", "en", "a", 1, "x"),
    (3, BASE.upper(), None, "b", 1, None), (4, None, "en", None, None, "x"), (5, "", "de", "b", 0, "x"),
    (6, LONG, "de", "b", 1, "x"), (6, LONG, "de", "b", 1, "x"), (7, "two words", "fr", "b", 1, "x"),
    (None, BASE, "en", "a", 1, "x"), (8, "  \n", "fr", None, 3, "x"), (9, "Two  WORDS", "fr", "c", 1, "x"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_near_duplicates(documents, nothing):
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept)
                   for r in near_duplicates.near_duplicate_groups(documents).collect())
    assert found == [
        (0, 96, 0, True), (1, 96, 1, True), (2, 98, 1, False), (3, 96, 1, False), (4, 0, 4, True),
        (5, 0, 5, True), (6, 29_996, 6, True), (6, 29_996, 6, True), (7, 1, 7, True), (8, 0, 8, True),
        (9, 1, 7, False)]
    kept = near_duplicates.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert near_duplicates.keep_one_of_each_group(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components.connected_components(links).collect()} == {
        (node, 0) for node in range(1, 200)}


def test_mixing_meets_targets_and_repeats_rows(spark, documents, nothing):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(id % 50 + 1 as int))").alias("text"),
        F.expr("CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 7 = 0 THEN NULL ELSE 'b' END").alias("source"))
    taken = mixing.sampled_copies(many, mixing.count_words(F.col("text"))).select(
        "row.source", "row.doc_id", "size", "target", "copies").collect()
    assert len(taken) == 3000 and max(r.copies for r in taken) <= 2
    for source in ("a", "b", None):
        own = [r for r in taken if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, abs=100)
    again = mixing.sampled_copies(many.repartition(7), mixing.count_words(F.col("text")))
    assert {(r.doc_id, r.copies) for r in taken} == {
        (r.doc_id, r.copies) for r in again.select("row.doc_id", "copies").collect()}
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mixing.mix_documents(nothing).count() == 0


def test_token_files_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    rows = sorted(token_files.tokenized(documents).collect(), key=lambda r: r.start)
    texts = sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, size)
        start += size
    assert token_files.tokenized(nothing).count() == 0


def test_archive_round_trip(spark):
    page = "<html>" + "é" * 100
    rows = [(3, "http://a/ b", page), (2, None, page), (None, "u", page), (5, "x", None), (6, "x", "same"),
            (7, "x", "same"), (2, "again", page)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    folder = run_folder(spark, "warc-test")
    back = warc.read_archive(warc.write_archive(pages, folder), folder).collect()
    digest = hashlib.sha256(page.encode()).hexdigest()
    assert all((r.payload_digest == digest) == (r.payload_bytes == 206) for r in back)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in back) == [
        (0, "revisit", 2), (2, "response", None), (2, "response", None), (3, "revisit", 2),
        (5, "response", None), (6, "response", None), (7, "response", None)]


def test_winnowing_keeps_shared_passages(spark):
    shared = " ".join(f"s{n}" for n in range(winnowing.GRAM_WORDS + winnowing.WINDOW - 1))
    rows = [(f"a b c {shared} d", f"{shared} z y x w v"), ("", None), ("one", "one"), (LONG, LONG)]
    codes = spark.createDataFrame(rows, "a STRING, b STRING").select(
        winnowing.winnow(F.col("a")).alias("a"), winnowing.winnow(F.col("b")).alias("b"))
    found = codes.select(winnowing.likeness(F.col("a"), F.col("b")).alias("like"), F.size("a").alias("n"),
                         winnowing.code_places(F.col("a")).alias("places")).collect()
    assert found[0].like > 0 and [r.like for r in found[1:]] == [1.0, 1.0, 1.0]
    assert [r.n for r in found[1:3]] == [0, 1]
    places = found[3].places
    assert places == sorted(places) and max(b - a for a, b in zip(places, places[1:])) <= winnowing.WINDOW


def test_decontamination_and_secrets_with_odd_rows(spark, documents, nothing):
    items = spark.createDataFrame([(1, " ".join(BASE.split()[10:40])), (2, None), (None, "x")],
                                  "item_id BIGINT, text STRING")
    clean = decontamination.without_benchmark_passages(documents, items)
    assert clean.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 4, 5, 6, 6, 7, 8, 9]
    assert decontamination.without_benchmark_passages(documents, items.limit(0)).count() == len(ROWS)
    assert decontamination.benchmark_passages(nothing, items).count() == 0
    assert all(r.secrets == [] for r in secrets.with_secrets(documents).collect())


def test_held_out_accuracy(spark, small_dir):
    data_dir = small_dir.replace("sf0.001", "sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", "quality").collect()}
    rows = [r for r in quality.document_quality(spark, data_dir).collect()
            if r.held_out and r.doc_id in labels]
    right = sum(r.predicted == labels[r.doc_id]["quality"] for r in rows)
    assert len(rows) > 500 and right >= 0.98 * len(rows)
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang").collect()}
    rows = [r for r in language.document_languages(spark, data_dir).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) >= 0.98 * len(rows)
