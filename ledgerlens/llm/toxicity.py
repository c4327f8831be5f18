"""Score toxicity with a linear classifier over character n-grams weighed by naive Bayes.

The frequency of each n-gram in a text is scaled by its naive Bayes log-count
ratio, the log of how much more of toxic than of other text it makes up, and a
logistic regression is fitted on the scaled values.  All n-grams count.  Ratios
shrink where the classes hardly differ, as those of rare n-grams are mostly
chance.  Groups of n-grams, formed by their hash, share a weight of the
regression, so the rows that it learns from are short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold, learning_sample
from ledgerlens.llm.ngrams import characters, ngram_codes
from ledgerlens.sources.tables import load_table

#: Labelled documents of each class to learn from, about.
SAMPLE_ROWS = 4000
SIZES = (4, 5)
BITS = 18
#: Squared standard errors at which a difference between the classes counts by a quarter; clearer ones count more.
DOUBT = 40
#: Weights that the regression learns; a power of two.
GROUPS = 512
RIDGE = 1.0
STEPS = 300
#: A text counts as toxic from this score on.
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """The weight of each n-gram hash, and the offset."""

    weights: np.ndarray
    offset: float

    def margin(self, text: bytes | None) -> float:
        """The log-odds of a text being toxic."""
        code, value = frequencies(text)
        return float(value @ self.weights[code]) + self.offset


def _codes(text: bytes | None) -> np.ndarray:
    chars = characters((text or b"").decode("utf-8", "replace"))
    return np.concatenate([ngram_codes(chars, n, BITS) for n in SIZES])


def frequencies(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-gram hashes, ascending, and the damped frequency of each."""
    codes = _codes(text)
    code, counts = np.unique(codes, return_counts=True)
    return code, np.log1p(counts * (3000 / max(1, len(codes))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram and class: how many texts hold it, and what share of the texts it makes up."""
    texts, share = np.zeros((2, 1 << BITS)), np.zeros((2, 1 << BITS))
    for batch in batches:
        for text, label, weight in zip(batch["text"], batch["label"].to_pylist(), batch["weight"].to_pylist()):
            code, n = np.unique(_codes(text.as_py()), return_counts=True)
            texts[label, code] += weight
            share[label, code] += weight * n / n.sum() if len(n) else 0
    code = np.flatnonzero(texts.any(axis=0))
    columns = (code, *texts[:, code], *share[:, code])
    yield pa.record_batch(dict(zip(("code", "texts0", "texts1", "share0", "share1"), map(pa.array, columns))))


def _fit(values: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge, by gradient steps scaled for each feature (Adam)."""
    fit = np.zeros(values.shape[1] + 1, np.float32)
    mean, spread = np.zeros_like(fit), np.zeros_like(fit)
    for step in range(1, STEPS + 1):
        error = weight * (1 / (1 + np.exp(-np.clip(values @ fit[:-1] + fit[-1], -30, 30))) - label)
        slope = np.append(error @ values + RIDGE * fit[:-1], error.sum()).astype(np.float32)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        fit -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return fit[:-1], float(fit[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from (doc_id, toxic) labels; without both classes the score is 0.5 for every text."""
    sample = learning_sample(docs, labels, "toxic", rows_per_class)
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BITS), 0.0)
    counted = sample.mapInArrow(_count, "code long, texts0 double, texts1 double, share0 double, share1 double")
    table = counted.groupBy("code").agg(*(F.sum(c).alias(c) for c in counted.columns[1:])).toArrow()  # one row per hash
    code, texts0, texts1, share0, share1 = (table[c].to_numpy() for c in table.column_names)
    n0, n1 = sizes[0] + 2, sizes[1] + 2
    pooled = (texts0 + texts1 + 2) / (n0 + n1)
    clear = ((texts1 + 1) / n1 - (texts0 + 1) / n0) ** 2 / (pooled * (1 - pooled) * (1 / n0 + 1 / n1) + 1e-12)
    ratio = np.zeros(1 << BITS)
    ratio[code] = np.log((share1 / n1 + 1e-6) / (share0 / n0 + 1e-6)) * (clear / (clear + DOUBT)) ** 2

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                code, value = frequencies(text.as_py())
                rows.append(np.bincount(code % GROUPS, value * ratio[code], GROUPS).astype(np.float32).tobytes())
            yield pa.record_batch({"label": batch["label"], "weight": batch["weight"], "grouped": pa.array(rows, pa.binary())})

    rows = sample.select("label", "weight", "text").mapInArrow(values, "label int, weight double, grouped binary").toArrow()
    matrix = np.frombuffer(b"".join(rows["grouped"].to_pylist()), np.float32).reshape(-1, GROUPS)
    weights, offset = _fit(matrix, rows["label"].to_numpy(), rows["weight"].to_numpy())
    return ToxicityModel(np.tile(weights, (1 << BITS) // GROUPS) * ratio, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every document: score from 0 to 1, higher for more toxic; predicted 1 from THRESHOLD on.

    Whole texts are scored, whatever their length.  Null counts as the empty
    text, which holds no n-grams and gets the score of the offset.  Repeated rows are
    scored alike; other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([model.margin(t.as_py()) for t in batch["text"]], float)
            score = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(score)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below THRESHOLD; rows and columns stay as they are, and nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.log(THRESHOLD / (1 - THRESHOLD))
        for batch in batches:
            texts = (t.as_buffer().to_pybytes() if t.is_valid else None for t in batch["text"])
            yield batch.filter(pa.array([model.margin(t) < limit for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; one fold of three is held out of learning."""
    docs, labels = load_table(spark, root, "documents"), load_table(spark, root, "labels")
    model = train_toxicity(docs, labels.where(fold("doc_id", 3) != 1))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
