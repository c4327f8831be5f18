"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_distance`` bits, and linked documents form groups.  Only distinct
fingerprints are joined, so a text copied a million times costs one row.

The join cuts the 64 bits into ``max_distance + 2`` blocks.  Two fingerprints
within the distance agree on at least two whole blocks, so for each pair of
blocks the fingerprints are dealt out by those bits, and each bucket is searched
with a binary trie: pairs of nodes go down together, count the bits in which
their paths differ, and stop as soon as the count exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Larger buckets are cut into cells of about this many fingerprints, which are joined pair by pair in separate tasks.
CELL_ROWS = 50_000
#: Node pairs that one trie step handles at a time; more wait on a stack.
STEP_PAIRS = 1_000_000
#: Rows that are searched at a time, and the rest of their last bucket.
STEP_ROWS = 500_000
#: Shingles hashed at a time, which bounds the memory that a very long document takes.
STEP_WORDS = 255 * 256


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set when more than half of the shingle hashes have it set.

    Shingles are runs of words in A-Z-lower-cased text, repeats included.  A
    shorter text is one shingle; a text without words, or null, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total, count = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, count, STEP_WORDS):
        part = words[start : start + STEP_WORDS + shingle_words - 1]
        if len(part) > shingle_words:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        else:
            shingles = [b" ".join(part)]
        digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        whole = len(bits) // 255 * 255  # sums of up to 255 bits fit a byte, which adds up fastest
        total += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        total += bits[whole:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, code): the fingerprint of every document as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "code": pa.array(codes.view(np.int64))})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, code long")


def _halves(codes: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the right child (bit set) of each trie node begins; a node is a range of the sorted codes."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        is_set = (codes[np.minimum(middle, len(codes) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return low


def trie_pairs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> Iterator[tuple]:
    """Index pairs (i, j) of codes in one bucket that differ in at most ``budget`` bits.

    ``starts`` and ``ends`` delimit the buckets; codes are distinct and sorted within each.
    """
    todo = [(63, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while todo:
        bit, a0, a1, b0, b1, differ = todo.pop()
        if len(a0) > STEP_PAIRS:
            cut = len(a0) // 2
            todo += [(bit, *(x[:cut] for x in (a0, a1, b0, b1, differ))), (bit, *(x[cut:] for x in (a0, a1, b0, b1, differ)))]
            continue
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaves & (a0 != b0)], b0[leaves & (a0 != b0)]
        near = np.bitwise_count(codes[i] ^ codes[j]) <= budget
        yield i[near], j[near]
        a0, a1, b0, b1, differ = (x[~leaves] for x in (a0, a1, b0, b1, differ))
        if not len(a0):
            continue
        am, bm, other = _halves(codes, a0, a1, bit), _halves(codes, b0, b1, bit), a0 != b0
        down = [
            (a0, am, b0, bm, differ),
            (am, a1, bm, b1, differ),
            (a0, am, bm, b1, differ + 1),
            tuple(x[other] for x in (am, a1, b0, bm, differ + 1)),  # within one node, the mirror image of the last
        ]
        a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(*down))
        live = (a0 < a1) & (b0 < b1) & (differ <= budget)
        todo.append((bit - 1, *(x[live] for x in (a0, a1, b0, b1, differ))))


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of i and j; root holds the smallest member known of each element's group."""
    while (apart := root[i] != root[j]).any():
        a, b = root[i[apart]], root[j[apart]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root


def _links_within(bucket: np.ndarray, code: np.ndarray, node: np.ndarray, budget: int) -> pa.RecordBatch:
    """Links that connect the nodes of each bucket; buckets are whole."""
    order = np.lexsort((code.view(np.uint64), bucket))
    bucket, code, node = bucket[order], code[order].view(np.uint64), node[order]
    fresh = np.ones(len(code), bool)
    fresh[1:] = (bucket[1:] != bucket[:-1]) | (code[1:] != code[:-1])
    bucket, code, node = bucket[fresh], code[fresh], node[fresh]
    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    root = np.arange(len(code))
    for i, j in trie_pairs(code, edges[:-1], edges[1:], budget):
        root = _join(root, i, j)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch({"a": pa.array(node[linked]), "b": pa.array(node[root[linked]])})


def _bucket_links(budget: int, step_rows: int = STEP_ROWS):
    """Search rows sorted by bucket, some whole buckets at a time, so that memory follows the largest bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([batch[c].to_numpy() for c in ("bucket", "code", "node")])
            rows += len(batch)
            if rows >= step_rows:
                columns = [np.concatenate(x) for x in zip(*held)]
                cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last bucket may go on
                if cut:
                    yield _links_within(*(c[:cut] for c in columns), budget)
                held, rows = [[c[cut:] for c in columns]], rows - cut
        if rows:
            yield _links_within(*(np.concatenate(x) for x in zip(*held)), budget)

    return run


def fingerprint_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(a, b) links that connect all ``nodes`` (node, code) within the distance, directly or through each other."""
    cuts = [64 * k // (max_distance + 2) for k in range(max_distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = F.array(*(F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    rows = nodes.select("node", "code", F.explode(tables).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    cells = F.ceil(F.col("n") / cell_rows)
    own, other = F.pmod(F.xxhash64("code"), cells), F.col("other")
    rows = rows.join(shared, "bucket").select("*", F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)).alias("other"))
    rows = rows.select(F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)).alias("bucket"), "code", "node")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(max_distance), "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id reachable over links, the document
    itself included.  Null and empty texts, and texts without words, have
    fingerprint zero and are linked like any other.  Documents with equal
    fingerprints are linked.  Rows that repeat a doc_id are each returned.  A
    null doc_id gets the group of its fingerprint but never names one.  Other
    columns are ignored; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    codes = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("node")), "codes")
    groups = connected_components(fingerprint_links(codes.where("node is not null"), max_distance))
    named = codes.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without all but the one with the smallest doc_id of each group; columns stay as they are.

    Documents are dropped by doc_id: those without one stay, and rows that
    repeat one stay or go together.
    """
    dropped = simhash_groups(docs, **options).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def simhash_near_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_groups(load_table(spark, root, "documents"))
