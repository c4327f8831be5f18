"""Identify the language of texts by the nearest of several centroids per language.

Texts become unit vectors of TF-IDF weighted letter trigrams.  For each
language a bounded sample of labelled texts is clustered by cosine, so that prose,
tables and mixed text each have a centroid of their own.  A text takes the
language of the centroid nearest to it, and is marked as rejected when it is
farther away than nearly all texts that formed the centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold
from ledgerlens.llm.ngrams import characters, ngram_codes
from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

NGRAM = 3
BITS = 12
#: Labelled texts of each language that are clustered, about.
SAMPLE_ROWS = 500
CENTROIDS = 4
ROUNDS = 10
#: The share of a cluster's own texts that lie beyond its rejection distance.
REJECTED_SHARE = 0.005
UNDETERMINED = "und"
STEP_ROWS = 256
#: Which code points below 65,536 are letters; those above all count as letters.
_LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])


@dataclass
class LanguageModel:
    """idf of each trigram hash; per centroid its language, unit vector and least accepted cosine."""

    idf: np.ndarray
    langs: np.ndarray
    centroids: np.ndarray
    least: np.ndarray


def _trigrams(text: str | None) -> np.ndarray:
    """Trigram hashes of the words alone: any run of other characters reads as one space."""
    chars = characters(text or "")
    letter = _LETTERS[np.minimum(chars, (1 << 16) - 1)] | (chars >= 1 << 16)
    return ngram_codes(np.where(letter, chars, 32)[letter | np.append(True, letter[:-1])], NGRAM, BITS)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, texts = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += np.bincount(_trigrams(text.as_py()), minlength=1 << BITS) > 0
        texts += len(batch)
    yield pa.record_batch({"code": pa.array([-1, *range(1 << BITS)]), "texts": pa.array([texts, *seen.tolist()])})


def vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    """A unit row for each text: damped trigram counts times idf."""
    counts = np.stack([np.bincount(_trigrams(t), minlength=1 << BITS) for t in texts])
    rows = np.log1p(counts, dtype=np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(idf: np.ndarray):
    """Spherical k-means over one language's sample; starts from texts far from each other."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")])
        rows = vectors(table["text"].to_pylist(), idf)
        chosen = [0]
        while len(chosen) < min(CENTROIDS, len(rows)):
            chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
        centres = rows[chosen]
        for _ in range(ROUNDS):
            own = (rows @ centres.T).argmax(axis=1)
            sums = np.stack([rows[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        cosine = rows @ centres.T
        own = cosine.argmax(axis=1)
        used = [k for k in range(len(centres)) if (own == k).any()]
        least = [float(np.quantile(cosine[own == k, k], REJECTED_SHARE)) for k in used]
        centres = [centres[k].astype(np.float32).tobytes() for k in used]
        return pa.table({"lang": [table["lang"][0].as_py()] * len(used), "centroid": pa.array(centres, pa.binary()), "least": pa.array(least, pa.float64())})

    return run


def train_languages(docs: DataFrame, rows_per_language: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the text and lang of documents; rows without either are ignored."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang").where("text is not null and lang is not null")
    counted = docs.select("text").mapInArrow(_count_texts, "code long, texts long").groupBy("code").agg(F.sum("texts").alias("texts"))
    texts = counted.orderBy("code").toArrow()["texts"].to_numpy()
    texts = texts if len(texts) else np.zeros(1 + (1 << BITS))
    idf = np.log((1 + texts[0]) / (1 + texts[1:])).astype(np.float32) + 1

    share = F.greatest(F.count("*") / rows_per_language, F.lit(1.0)).alias("weight")
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("weight") < 1_000_000
    languages = F.broadcast(docs.groupBy("lang").agg(share))  # one row per language
    sample = docs.join(languages, "lang").where(chosen).select("doc_id", "lang", "text")
    clusters = sample.groupBy("lang").applyInArrow(_cluster(idf), "lang string, centroid binary, least double")
    table = materialize(clusters, "centroids").orderBy("lang", "centroid").toArrow()
    centroids = [np.frombuffer(c.as_buffer(), np.float32) for c in table["centroid"]]
    return LanguageModel(idf, np.array(table["lang"].to_pylist(), object), np.reshape(centroids, (-1, 1 << BITS)).astype(np.float32), table["least"].to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every document.

    score is the cosine to the nearest centroid, from 0 to 1.  A text that is
    null or has no letter gets ``und`` and score 0; so does every text when
    nothing was learned.  rejected marks texts that are too far from every
    centroid to trust lang_pred.  Whole texts are read, whatever their length.
    Other columns are ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), STEP_ROWS):
                part = batch.slice(start, STEP_ROWS)
                texts = part["text"].to_pylist()
                known = np.array([bool(len(model.langs) and t and any(map(str.isalpha, t))) for t in texts], bool)
                score, lang, rejected = np.zeros(len(texts)), np.full(len(texts), UNDETERMINED, object), ~known
                if known.any():
                    cosine = vectors([t for t, k in zip(texts, known) if k], model.idf) @ model.centroids.T
                    best = cosine.argmax(axis=1)
                    score[known] = np.clip(cosine.max(axis=1), 0, 1)
                    lang[known], rejected[known] = model.langs[best], cosine.max(axis=1) < model.least[best]
                yield pa.record_batch({"doc_id": part["doc_id"], "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score), "rejected": pa.array(rejected)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents; one fold of four is held out of learning."""
    docs = load_table(spark, root, "documents")
    model = train_languages(docs.where(fold("doc_id", 4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
