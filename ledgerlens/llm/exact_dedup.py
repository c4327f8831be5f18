"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

Texts are equal when they are identical after replacing every run of ASCII white
space by one space.  A fingerprint is the text's bytes read as a polynomial
modulo two primes, so fingerprints of neighbouring chunks combine into that of
the whole by shifting the second by the length of the first.  Documents of
equal fingerprint and length are then compared chunk by chunk, and only texts
that really are equal share a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

#: (modulus, base) of the two polynomials; the moduli are primes below 2**31.
POLYNOMIALS = ((2147483647, 1000003), (2147483629, 998244353))
CHUNK_BYTES = 1 << 14
#: Longer texts are cut into pieces of this size, which are hashed in parallel.
PIECE_BYTES = 8 << 20
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def normalised(text: bytes | None) -> bytes:
    """The text with every run of white space replaced by one space; null is empty."""
    if not text:
        return b""
    words = text.split()
    if not words:
        return b" "
    return b" " * (text[0] in WHITE_SPACE) + b" ".join(words) + b" " * (text[-1] in WHITE_SPACE)


def _powers(modulus: int, base: int) -> np.ndarray:
    out = np.ones(CHUNK_BYTES, np.uint64)
    done = 1
    while done < CHUNK_BYTES:  # each step doubles the table
        out[done : 2 * done] = out[:done] * np.uint64(pow(base, done, modulus)) % np.uint64(modulus)
        done *= 2
    return out


POWERS = tuple(_powers(*p) for p in POLYNOMIALS)


def chunk_fingerprint(chunk: bytes) -> tuple[int, ...]:
    """Fingerprint of at most CHUNK_BYTES bytes: the sum of byte i times base**i, for each polynomial."""
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    return tuple(int(values @ powers[: len(values)]) % modulus for powers, (modulus, _) in zip(POWERS, POLYNOMIALS))


def combine(left: tuple[int, ...], left_bytes: int, right: tuple[int, ...]) -> tuple[int, ...]:
    """Fingerprint of two texts written one after the other."""
    return tuple((a + b * pow(base, left_bytes, modulus)) % modulus for a, b, (modulus, base) in zip(left, right, POLYNOMIALS))


def text_fingerprint(text: bytes) -> int:
    """Both polynomials of a text of any length in one 62-bit integer."""
    whole = (0,) * len(POLYNOMIALS)
    for at in range(0, len(text), CHUNK_BYTES):
        whole = combine(whole, at, chunk_fingerprint(text[at : at + CHUNK_BYTES]))
    return whole[0] << 31 | whole[1]


PRINTS = "doc_id long, code long, n_bytes long, text_sha256 string, mark long"


def _normal_text() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")


def _piecewise(docs: DataFrame, piece_bytes: int) -> DataFrame:
    """Fingerprints of huge texts: pieces are hashed by different tasks, shifted to their place and summed."""
    whole = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), _normal_text().alias("text"))
    facts = {"n_bytes": F.octet_length("text").cast("long"), "text_sha256": F.sha2("text", 256), "mark": F.xxhash64("text")}
    names = ("doc_id", *facts)
    pieces = whole.withColumns(facts).select("row", *names, "text", F.explode(F.sequence(F.lit(0), F.floor(F.col("n_bytes") / piece_bytes))).alias("piece"))
    part = F.substring("text", (F.col("piece") * piece_bytes + 1).cast("int"), F.lit(piece_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [text_fingerprint(text.as_py()) for text in batch["part"]]
            placed = [combine((0, 0), piece.as_py() * piece_bytes, (code >> 31, code & (1 << 31) - 1)) for piece, code in zip(batch["piece"], codes)]
            first, second = zip(*placed) if placed else ((), ())
            yield pa.record_batch({"row": batch["row"], "first": pa.array(first, pa.int64()), "second": pa.array(second, pa.int64())} | {c: batch[c] for c in names})

    spread = pieces.select("row", *names, "piece", part.alias("part")).repartition("row", "piece")
    hashed = spread.mapInArrow(run, "row long, first long, second long, doc_id long, n_bytes long, text_sha256 string, mark long")
    sums = (F.sum(c) % modulus for c, (modulus, _) in zip(("first", "second"), POLYNOMIALS))
    code = F.shiftleft(next(sums), 31).bitwiseOR(next(sums)).alias("code")
    return hashed.groupBy("row", *names).agg(code).select("doc_id", "code", *facts)


def fingerprints(docs: DataFrame, fingerprint=text_fingerprint, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(doc_id, code, n_bytes, text_sha256, mark) of every document's normalised text; mark tells apart rows that share a doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = normalised(value.as_py())
                rows.append((fingerprint(text), len(text), hashlib.sha256(text).hexdigest(), xxhash.xxh64_intdigest(text, 42)))
            code, size, sha, mark = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "code": pa.array(code, pa.int64()), "n_bytes": pa.array(size, pa.int64()),
                "text_sha256": pa.array(sha, pa.string()), "mark": pa.array(np.array(mark, np.uint64).view(np.int64)),
            })

    huge = F.coalesce(F.octet_length("text") > piece_bytes, F.lit(False))
    rows = docs.where(~huge).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, PRINTS).unionByName(_piecewise(docs.where(huge), piece_bytes))


def exact_groups(docs: DataFrame, fingerprint=text_fingerprint, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    keep_id is the smallest doc_id among the documents of equal text and kept
    tells whether that is this document.  Null counts as the empty text.
    group_size counts rows, so a repeated row counts again.  Rows that share a
    doc_id are each compared by their own text.  Rows with a null doc_id are
    compared like others but never named as keep_id while another row of their
    text has an id.  Other columns are ignored; an empty table gives an empty
    result.
    """
    prints = materialize(fingerprints(docs, fingerprint, piece_bytes), "fingerprints")
    same = ["code", "n_bytes"]
    groups = prints.groupBy(same).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    shared = prints.join(groups.where("group_size > 1"), same).select("doc_id", "mark", *same).distinct()

    # Within a group of equal texts, the smallest and the largest version of each chunk are the same bytes.
    # Both are folded before the shuffle, so a group may hold any share of the rows.
    own_text = F.expr("a.doc_id <=> b.doc_id and a.mark = b.mark")
    texts = docs.select(F.col("doc_id").cast("long"), _normal_text().alias("text")).withColumn("mark", F.xxhash64("text"))
    texts = texts.alias("a").join(shared.alias("b"), own_text).select("a.*", *same)
    count = F.ceil(F.greatest(F.octet_length("text"), F.lit(1)) / CHUNK_BYTES).cast("int")
    chunks = texts.select(*same, "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("chunk"))
    chunks = chunks.withColumn("part", F.substring("text", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    spans = chunks.groupBy(*same, "chunk").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    mixed = materialize(spans.where("low <> high").select(same).distinct(), "mixed")

    whole = prints.join(groups, same)
    if not mixed.isEmpty():  # different texts with one fingerprint: group these by the text itself
        apart = texts.join(mixed, same)
        classes = apart.groupBy(*same, "text").agg(F.min("doc_id").alias("own_id"), F.count("*").alias("own_size"))
        own = apart.join(classes, [*same, "text"]).select("doc_id", "mark", "own_id", "own_size", F.lit(True).alias("apart")).distinct()
        whole = whole.alias("a").join(own.alias("b"), own_text, "left").select("a.*", "own_id", "own_size", "apart").withColumns(
            {"keep_id": F.when(F.col("apart"), F.col("own_id")).otherwise(F.col("keep_id")), "group_size": F.coalesce("own_size", "group_size")}
        )
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return whole.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate groups of all documents."""
    return exact_groups(load_table(spark, root, "documents"))
