"""Hard negatives for contrastive training: rows of other labels that score almost as high.

Anchors look for their best rows of the same label, the positives, then for the best rows of
other labels whose score lies in a range below that of each positive. Components are integers,
so scores are exact.

Vectors are stored in windows with similar angles to a few reference directions; angles rule out
whole windows (see ``angle_windows``). Anchors go in blocks of at most ``BLOCK_BYTES``, each
broadcast and compared with the windows where these lie. Windows are gone through in rounds that
grow by a factor of ``GROWTH``: what one round finds raises the score that rows of the next must
reach, so each anchor gets only a few rows from a round, however many tasks work on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as Rows
from pyspark.sql import functions as F

from marquee.llm.angle_windows import Anchors, Search, Window, angles_to
from marquee.llm.storage import stored
from marquee.session import run_folder

SCALE = 256
REFERENCES = 16
WINDOW_ROWS = 1024
FIRST_WINDOWS = 64
GROWTH = 8
BLOCK_BYTES = 1 << 24
LEAST_PERCENT = 80
POSITIVES = 5
NEGATIVES = 5

_MEASURED_DDL = ("vec_id long, label long, vector binary, norm double, angles array<double>, "
                 "nearest int, angle double")
_WINDOW_DDL = ("round int, vec_ids binary, labels binary, vectors binary, least_angles binary, "
               "most_angles binary, least_norm double, most_norm double")
RESULT_DDL = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")


def _usable(embeddings: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector whose components are all finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    return embeddings.where("vec_id is not null and label is not null").where(
        F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Integer components of each vector, with zeros after the end of shorter ones."""
    lengths = np.diff(vectors.offsets.to_numpy())
    filled = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(filled.shape)
    matrix[filled] = np.floor(SCALE * vectors.flatten().to_numpy())
    return matrix


def _measured(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Integer vectors with their norms and their angles to the references."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["embedding"])
            norms = np.linalg.norm(vectors, axis=1)
            angles = angles_to(references, vectors, norms)
            nearest = angles.argmin(1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "label": batch["label"],
                "vector": pa.array([row.tobytes() for row in vectors], pa.binary()),
                "norm": norms, "angles": pa.array(list(angles), pa.list_(pa.float64())),
                "nearest": nearest, "angle": angles[np.arange(len(angles)), nearest]})

    return rows.mapInArrow(run, _MEASURED_DDL)


def _stacked(vectors: list[bytes]) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(row.ljust(width, b"\0") for row in vectors),
                         np.float64).reshape(len(vectors), -1)


def _packed(rows: pa.Table, last_round: int, windows: float, first: int) -> pa.RecordBatch:
    ids, norms = rows["vec_id"].to_numpy(), rows["norm"].to_numpy()
    angles = np.array(rows["angles"].to_pylist()).reshape(len(ids), -1)
    # A window's round follows from a number between 0 and the number of windows.
    drawn = np.random.default_rng(abs(int(ids[0]))).random() * windows
    round_ = 0 if drawn < first else 1 + int(math.log(drawn / first, GROWTH))
    return pa.RecordBatch.from_pydict({
        "round": pa.array([min(round_, last_round)], pa.int32()), "vec_ids": [ids.tobytes()],
        "labels": [rows["label"].to_numpy().tobytes()],
        "vectors": [_stacked(rows["vector"].to_pylist()).tobytes()],
        "least_angles": [angles.min(0).tobytes()], "most_angles": [angles.max(0).tobytes()],
        "least_norm": [norms.min()], "most_norm": [norms.max()]})


def _window(row: dict) -> Window:
    ids = np.frombuffer(row["vec_ids"], np.int64)
    return Window(
        ids, np.frombuffer(row["labels"], np.int64),
        np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1),
        np.frombuffer(row["least_angles"], np.float64),
        np.frombuffer(row["most_angles"], np.float64), row["least_norm"], row["most_norm"])


@dataclass
class VectorWindows:
    """A table of windows, parted by the round in which they are searched."""

    table: DataFrame
    rounds: int

    def best(self, anchors: Anchors, owner: np.ndarray, least: np.ndarray, most: np.ndarray,
             alike: bool, count: int) -> DataFrame:
        """The ``count`` best rows for each request: ``request``, ``rank``, ``vec_id``, ``score``.

        Higher scores come first, then smaller ids. See ``angle_windows.Search`` for requests.
        """
        spark, best = self.table.sparkSession, None
        for round_ in range(self.rounds):
            sent = spark.sparkContext.broadcast((anchors, owner, least, most, alike, count))

            def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
                search = Search(*sent.value)
                for batch in batches:
                    for at in range(batch.num_rows):
                        search.look_into(_window(batch.slice(at, 1).to_pylist()[0]))
                request, score, vec_id = search.found
                yield pa.RecordBatch.from_pydict({
                    "request": request, "vec_id": vec_id,
                    "score": pa.array(score.tolist()).cast(pa.int64())})

            found = self.table.where(F.col("round") == round_).mapInArrow(
                run, "request long, vec_id long, score long")
            if best is not None:
                found = found.union(best.select("request", "vec_id", "score"))
            order = Rows.partitionBy("request").orderBy(F.desc("score"), "vec_id")
            best = stored(found.withColumn("rank", F.row_number().over(order)).where(
                F.col("rank") <= count), "best-rows")
            if round_ + 1 < self.rounds:
                reached = best.where(F.col("rank") == count).select("request", "score").toArrow()
                least = least.copy()
                least[reached["request"].to_numpy()] = reached["score"].to_numpy()
        return best


def _windows(rows: DataFrame, references: np.ndarray, number: int) -> VectorWindows:
    size, first = WINDOW_ROWS, FIRST_WINDOWS
    windows = number / size
    rounds = 1 + max(0, math.ceil(math.log(max(windows / first, 1), GROWTH)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            table = pa.Table.from_batches(waiting)
            whole = table.num_rows - table.num_rows % size
            for at in range(0, whole, size):
                yield _packed(table.slice(at, size), rounds - 1, windows, first)
            waiting = table.slice(whole).to_batches()
        if waiting:
            yield _packed(pa.Table.from_batches(waiting), rounds - 1, windows, first)

    order = ("nearest", "angle", F.xxhash64("vec_id"))
    path = run_folder(rows.sparkSession, "windows")
    _measured(rows, references).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, _WINDOW_DDL).write.partitionBy("round").parquet(path)
    return VectorWindows(rows.sparkSession.read.schema(_WINDOW_DDL).parquet(path), rounds)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and positive, the best rows of other labels (columns ``RESULT_DDL``).

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Components are multiplied by
    ``SCALE`` and rounded down. A negative's score is at most the positive's and at least
    ``LEAST_PERCENT`` of it. Rows without an id, a label or a vector of finite numbers take no
    part; a shorter vector counts as ending in zeros. Scores must fit into 64 bits.
    """
    spark = embeddings.sparkSession
    rows = _usable(embeddings)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], RESULT_DDL)
    references = _matrix(sample["embedding"].combine_chunks())
    windows = _windows(rows, references, rows.count())
    anchors = stored(_measured(_usable(embeddings.where(is_anchor)), references), "anchors")
    size = anchors.agg(F.sum(F.octet_length("vector"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    path = run_folder(spark, "hard-negatives")
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        _mined(windows, part).write.mode("append").parquet(path)
    return spark.read.schema(RESULT_DDL).parquet(path)


def _mined(windows: VectorWindows, block: pa.Table) -> DataFrame:
    """The hard negatives of one block of anchors."""
    number = block.num_rows
    anchors = Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(),
                      _stacked(block["vector"].to_pylist()), block["norm"].to_numpy(),
                      np.array(block["angles"].to_pylist()).reshape(number, -1))
    everything = np.full(number, np.inf)
    positives = windows.best(anchors, np.arange(number), -everything, everything, True,
                             POSITIVES).orderBy("request", "rank").toArrow()
    owner, score = positives["request"].to_numpy(), positives["score"].to_numpy()
    # The smallest whole score that is at least LEAST_PERCENT of the positive's.
    least = -(-LEAST_PERCENT * score // 100)
    negatives = windows.best(anchors, owner, least, score, False, NEGATIVES)
    asked = negatives.sparkSession.createDataFrame(pa.table({
        "request": np.arange(len(owner)), "anchor_id": anchors.vec_ids[owner],
        "positive_id": positives["vec_id"], "positive_score": positives["score"]}))
    return negatives.join(asked, "request").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
