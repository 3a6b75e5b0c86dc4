"""Whole results of text operators against plain Python, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import (decontamination, groups, hard_negatives, manifest, near_duplicates, secrets,
                         shared_chunks, token_files, warc, winnowing)
from marquee.session import run_folder

SPACE = r"[^\x20\x09-\x0D]+"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --- manifests ---------------------------------------------------------------------


def grown(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree of pairs, and each leaf's way up."""
    level, below, ways = leaves, [[at] for at in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = range(0, len(level), 2)
        for start in runs:
            for at in range(start, min(start + 2, len(level))):
                for leaf in below[at]:
                    ways[leaf].append(("".join(level[start:at]), "".join(level[at + 1 : start + 2])))
        below = [sum(below[start : start + 2], []) for start in runs]
        level = [digest(*level[start : start + 2]) for start in runs]
    return level[0], ways


@pytest.mark.parametrize("height", [1, 3, 10])
def test_manifest_and_proofs(spark, height):
    rows = [(at, f"é{at}" if at % 5 else None, "s", ["en", "de", None, "en"][at % 4], at)
            for at in range(37)] + [(None, "", None, "fr", None), (40, "x", "s", "zz", 1), (40, "x", "s", "zz", 1)]
    documents = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, source STRING, lang STRING, n_chars BIGINT")
    found = manifest.write_manifest(documents.withColumn("digest", manifest.document_digest()),
                                    height=height)

    def leaf(row: tuple) -> str:
        doc_id, text, source, lang, n_chars = row
        return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}"
                        for value in (doc_id, source, lang, n_chars, text)))

    trees = {}
    for row in sorted(rows, key=lambda row: (row[3] or "", -1 if row[0] is None else row[0])):
        trees.setdefault(row[3] or "", []).append(leaf(row))
    subroots = {lang: grown(leaves) for lang, leaves in trees.items()}
    root, ways = grown([subroot for subroot, _ in subroots.values()])
    expected = Counter((leaf_, subroot, tuple(way + top)) for (subroot, own), top, leaves in zip(
        subroots.values(), ways, trees.values()) for leaf_, way in zip(leaves, own))
    proved = found.prove().withColumn("folded", manifest.folded(F.col("digest"), F.col("proof"))).collect()
    assert found.root == root and {r.folded for r in proved} == {r.root for r in proved} == {root}
    assert Counter((r.digest, r.subroot, tuple(map(tuple, r.proof))) for r in proved) == expected
    one = found.prove(found.leaves.where("doc_id = 7")).collect()
    assert [r.proof for r in one] == [r.proof for r in proved if r.doc_id == 7]
    empty = manifest.write_manifest(documents.limit(0).withColumn("digest", F.lit("")))
    assert empty.root is None and empty.prove().count() == 0


# --- tokens ------------------------------------------------------------------------


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_chunks_equals_the_tokenizer(spark, name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer_json = shared_chunks.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer = shared_chunks.load_tokenizer(tokenizer_json)
    draw = random.Random(2)
    words = ["shared", "it\'s", "夜夜", "é", "E\u0301", "x1,y", "<|endoftext|>", "  ", "\n", "don\'t!", "Σας"]
    passage = " ".join(draw.choices(words, k=400))
    texts = [None, "", " ", passage, passage[7:], f"Start {passage} end", "夜" * 3000, "a" * 2000] + [
        draw.choice([" ", "", "  "]).join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(60)]
    rows = spark.createDataFrame([(text, at, "kept") for at, text in enumerate(texts)],
                                 "text STRING, doc_id INT, decoded STRING")
    encoded = shared_chunks.encode_texts(rows, tokenizer_json)
    together = {r.doc_id: r.decoded for r in shared_chunks.encode_texts(
        rows, tokenizer_json, decode=True).collect()}
    for row in shared_chunks.decode_ids(encoded, tokenizer_json).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == together[row.doc_id] == tokenizer.decode(ids, skip_special_tokens=False)
    assert shared_chunks.encode_texts(rows.limit(0), tokenizer_json).count() == 0


def test_checksums_of_token_files(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = shared_chunks.load_tokenizer(shared_chunks.read_tokenizer())
    rows = [(3, "One two"), (1, None), (2, "three, 夜")]
    found = token_files.tokenized(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    for row in found:
        ids = tokenizer.encode(dict(rows)[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


# --- hard negatives ----------------------------------------------------------------


@pytest.mark.parametrize("rounds", [1, 3])
def test_hard_negatives(spark, monkeypatch, rounds):
    if rounds > 1:
        monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", 16)
        monkeypatch.setattr(hard_negatives, "FIRST_WINDOWS", 2)
        monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 200)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 6)).round(1)
    vectors[50:90] = vectors[50]
    vectors[90:95] = 0
    rows = [(at, vector.tolist(), at % 3, "x") for at, vector in enumerate(vectors)]
    odd = [(300, None, 1, "x"), (301, [1.0, float("nan")], 1, "x"), (302, [None, 1.0], 1, "x"),
           (303, [1.0], None, "x"), (None, [1.0], 1, "x"), (304, [float("inf")], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, rank STRING")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    whole = np.floor(256 * np.float32(vectors).astype(float)).astype(int)
    scores, expected = whole @ whole.T, []
    for anchor in range(0, 300, 20):
        order = sorted(range(300), key=lambda at: (-scores[anchor, at], at))
        alike = [at for at in order if at % 3 == anchor % 3 and at != anchor][:5]
        for positive in alike:
            best = scores[anchor, positive]
            fits = [at for at in order if at % 3 != anchor % 3
                    and 80 * best <= 100 * scores[anchor, at] <= 100 * best][:5]
            expected += [(anchor, positive, rank, at, best, scores[anchor, at])
                         for rank, at in enumerate(fits, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


# --- near duplicates ---------------------------------------------------------------


def test_families_that_drift_apart(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", 8)
    monkeypatch.setattr(groups, "REPRESENTATIVES", 2)
    draw, base, texts = random.Random(3), [f"w{at}" for at in range(60)], []
    for at in range(200):
        words = list(base)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(60)] = f"x{draw.randrange(9999)}"
        texts.append(" ".join(words))
        if at % 50 == 49:
            base = [word if draw.random() < 0.93 else f"b{draw.randrange(9999)}" for word in base]
    sets = [{tuple(text.split()[at : at + 5]) for at in range(56)} for text in texts]
    lowest = list(range(200))
    for one in range(200):
        for other in range(one):
            if 100 * len(sets[one] & sets[other]) >= 75 * len(sets[one] | sets[other]):
                a, b = sorted((lowest[one], lowest[other]))
                lowest = [a if part == b else part for part in lowest]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert found == dict(enumerate(lowest))


def test_columns_with_clashing_names_stay(spark):
    rows = spark.createDataFrame([(1, "a b c", 5, "t", 2, 3)], "doc_id BIGINT, text STRING, text_hash INT, "
                                 "quality_score STRING, size INT, bit INT")
    labels = spark.createDataFrame([(1, 1)], "doc_id BIGINT, quality INT")
    from marquee.llm.mixing import mix_documents
    from marquee.llm.quality import keep_good_documents

    source = rows.withColumn("source", F.lit("a"))
    for kept in (near_duplicates.keep_one_of_each_group(rows), keep_good_documents(rows, labels),
                 mix_documents(source).drop("source").distinct()):
        assert kept.columns == rows.columns and [tuple(r) for r in kept.collect()] == [
            (1, "a b c", 5, "t", 2, 3)]


# --- fingerprints, archives, secrets, benchmark items ---------------------------------


def test_fingerprints_equal_plain_winnowing(spark):
    def signed(value: int) -> int:
        return value - (value >> 63 << 64)

    def both(one: int, other: int) -> int:
        first = xxhash.xxh64_intdigest(one.to_bytes(8, "little", signed=True), 42)
        return signed(xxhash.xxh64_intdigest(other.to_bytes(8, "little", signed=True), first))

    def codes(text: str) -> list[int]:
        words = [signed(xxhash.xxh64_intdigest(word.encode(), 42)) for word in text.split()]
        grams = [both(both(both(*words[at : at + 2]), both(*words[at + 2 : at + 4])), words[at + 4])
                 for at in range(len(words) - 4)]
        listed = [((gram & 0x7FFFFFFF) << 32) + 2**31 - 1 - at for at, gram in enumerate(grams)]
        return list(dict.fromkeys(min(listed[at : at + 8]) for at in range(max(1, len(listed) - 7))))

    draw = random.Random(1)
    texts = [" ".join(draw.choices("abc", k=size)) for size in (5, 9, 12, 13, 200)]
    rows = spark.createDataFrame([(text,) for text in texts], "text STRING")
    assert [r.c for r in rows.select(winnowing.winnow(F.col("text")).alias("c")).collect()] == [
        codes(text) for text in texts]


@pytest.mark.parametrize("letters", ["夜星月日水火", "abcdef"])
def test_passages_without_spaces_are_found_wherever_they_start(spark, letters):
    draw = random.Random(1)
    passage = "".join(draw.choices(letters, k=3000))
    rows = spark.createDataFrame([(passage, "x" + passage), (passage, "yy" + passage[1500:])],
                                 "a STRING, b STRING")
    found = rows.select(winnowing.likeness(
        winnowing.winnow(F.col("a")), winnowing.winnow(F.col("b"))).alias("like")).collect()
    assert found[0].like > 0.98 and 0.4 < found[1].like < 0.6


def test_single_records_are_read_by_their_identifier(spark):
    page = "<html>" + "same " * 50
    pages = spark.createDataFrame([(at, "u", page if at % 3 else f"{page}{at}") for at in range(40)],
                                  "page_id BIGINT, url STRING, html STRING")
    folder = run_folder(spark, "warc-lookup")
    index = warc.write_archive(pages, folder)
    one = warc.read_archive(warc.find_records(index, 6), folder).collect()
    assert [(r.page_id, r.record_type, r.payload_digest) for r in one] == [(6, "response", digest(f"{page}6"))]
    rest = warc.read_archive(warc.find_records(index, 5, 99), folder).collect()
    assert [(r.page_id, r.record_type, r.refers_to) for r in rest] == [(5, "revisit", 1)]


def test_base_secrets_equal_plain_patterns():
    # Credentials are made up at random for this test.
    draw = random.Random(6)
    parts = ["password", "PassWd", "api_key", "apikey", "token", "\"", "\'", " ", ":", "=", "AKIA", "ABCDEFGHIJKL",
             "0123456789abcdef", "deadbeef", "é", "\n", "x/y+z", "secret"]
    plain = [("assign", re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"\']?\x20*[:=]\x20*[\"\']?"
                                   r"([A-Za-z0-9+/_.=-]+)"), 2, 8),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]+"), 0, 32)]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        found = {(secrets.KINDS[kind], start, end) for start, end, kind in secrets.find_secrets(text)}
        assert {row for row in found if row[0] in ("assign", "access", "hex")} == {
            (kind, match.start(), match.end()) for kind, pattern, group, least in plain
            for match in pattern.finditer(text) if len(match[group]) >= least}, text


def test_benchmark_passages_equal_plain_comparison(spark):
    draw = random.Random(8)
    items = [[f"i{item}w{at}" for at in range(draw.randint(9, 40))] for item in range(12)]
    texts = []
    for _ in range(200):
        words = [f"f{draw.randrange(500)}" for _ in range(60)]
        part = list(draw.choice(items))
        for _ in range(draw.randint(0, 3)):
            part[draw.randrange(len(part))] = "other"
        texts.append(words[:30] + part[: draw.randint(4, len(part))] + words[30:])

    def grams(words: list[str]) -> list[tuple]:
        return [tuple(words[at : at + 5]) for at in range(len(words) - 4)]

    expected = set()
    for at, text in enumerate(texts):
        for number, item in enumerate(items):
            wanted, own = Counter(grams(item)), grams(text)
            best = max((Counter(own[start : start + wanted.total()]) & wanted).total()
                       for start in range(len(own) - wanted.total() + 1))
            if best >= 0.75 * wanted.total():
                expected.add((at, number, round(best / wanted.total(), 9)))
    rows, listed = (spark.createDataFrame([(at, " ".join(words)) for at, words in enumerate(part)],
                                          f"{key} BIGINT, text STRING")
                    for key, part in (("doc_id", texts), ("item_id", items)))
    found = {(r.doc_id, r.item_id, round(r.similarity, 9))
             for r in decontamination.benchmark_passages(rows, listed).collect()}
    assert found == expected and len(expected) > 10


# --- toxicity ----------------------------------------------------------------------
