"""Score text quality by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are built from pieces of texts labelled good and bad.
A text is cut into pieces that are compressed with either; the difference of the
two total sizes over their sum becomes a score through a logistic curve that is
fitted on labelled texts that the dictionaries did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold, learning_sample
from ledgerlens.sources.tables import load_table

#: Labelled documents of each class to learn from, about; half build the dictionary, half fit the curve.
SAMPLE_ROWS = 6000
#: Pieces of each class that a dictionary is built from.
SAMPLE_PIECES = 5000
PIECE_BYTES = 2048
DICTIONARY_BYTES = 256 << 10
LEVEL = 3
#: A text scores at least this much as good to count as good.
THRESHOLD = 0.5


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the curve score = 1 / (1 + exp(-(offset + slope * difference)))."""

    dictionaries: tuple[bytes, bytes]
    offset: float
    slope: float


def _pieces(text: bytes | None) -> list[bytes]:
    text = text or b""
    return [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def size_differences(rows: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    """Replaces binary ``text`` by ``difference``: (bad size - good size) / (bad size + good size), 0 for an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good = (
            zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
            for d in dictionaries
        )
        for batch in batches:
            out = []
            for text in batch["text"]:
                pieces = _pieces(text.as_py())
                a, b = (sum(len(c.compress(p)) for p in pieces) for c in (bad, good))
                out.append((a - b) / (a + b) if pieces else 0.0)
            kept = {n: batch[n] for n in batch.schema.names if n != "text"}
            yield pa.record_batch({**kept, "difference": pa.array(out, pa.float64())})

    kept = [f"`{n}` {t}" for n, t in rows.dtypes if n != "text"]
    return rows.mapInArrow(run, ", ".join([*kept, "difference double"]))


def _curve(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic fit by Newton's method, with a small ridge that keeps separable data finite."""
    rows, fit, ridge = np.stack([np.ones(len(x)), 100 * x], axis=1), np.zeros(2), np.array([1e-3, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        slope = rows.T @ (weight * (p - label)) + ridge * fit
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag(ridge)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(fit[0]), float(100 * fit[1])


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from (doc_id, quality) labels; without both classes the score is the same for every text."""
    sample = learning_sample(docs, labels, "quality", rows_per_class)
    builds = F.pmod(F.xxhash64(F.lit("dictionary"), "doc_id"), F.lit(2)) == 0
    starts = F.explode(F.sequence(F.lit(0), F.floor((F.octet_length("text") - 1) / PIECE_BYTES).cast("int"))).alias("k")
    pieces = sample.where(builds & (F.octet_length("text") > 0)).select("label", "text", starts)
    pieces = pieces.select("label", F.substring("text", F.col("k") * PIECE_BYTES + 1, F.lit(PIECE_BYTES)).alias("piece"))
    chosen = [
        [bytes(r.piece) for r in pieces.where(F.col("label") == k).orderBy(F.xxhash64("piece")).limit(SAMPLE_PIECES).collect()]
        for k in (0, 1)
    ]
    if not all(chosen):
        return QualityModel((b"", b""), 0.0, 0.0)
    dictionaries = tuple(map(_dictionary, chosen))
    rest = size_differences(sample.where(~builds), dictionaries).select("difference", "label", "weight").toArrow()
    return QualityModel(dictionaries, *_curve(*(rest[c].to_numpy().astype(float) for c in rest.column_names)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, predicted) of every document: score from 0 to 1, higher for better text; predicted 1 from THRESHOLD on.

    Whole texts are scored, whatever their length.  Null and empty texts get the
    score of an undecided comparison.  Repeated rows are scored alike; other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    score = 1 / (1 + F.exp(-(F.lit(model.offset) + F.lit(model.slope) * F.col("difference"))))
    scored = size_differences(rows, model.dictionaries).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; one fold of three is held out of learning."""
    docs, labels = load_table(spark, root, "documents"), load_table(spark, root, "labels")
    model = train_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
