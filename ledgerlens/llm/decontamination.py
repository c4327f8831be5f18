"""Find documents that hold benchmark items, copied or lightly reworded.

Each benchmark item is described by its rarest words that documents use.
Passages of documents become TF-IDF vectors over those words and are projected
onto the leading singular directions of all passages (latent semantic
analysis), found by a distributed randomised SVD.  Passages near an item by
cosine are candidates.  So are those that share as many of its rare words as a
copy must, so that no copy within a passage depends on what the projection
keeps.  Candidates count when the item's words recur in order (longest common
subsequence) and the words of its answer, if it has one, are there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

#: Documents are read in blocks of this many words; a passage is two neighbouring blocks.
BLOCK_WORDS = 32
#: Longer items are searched for in equal pieces; a piece no longer than a block always lies within one passage.
PIECE_WORDS = BLOCK_WORDS
#: Each piece is searched for by so many rare words that a copy of it shares at least this many, whichever others were replaced.
SHARED_WORDS = 2
RANK = 128
#: Columns that the decomposition carries along beyond its rank, which makes the last ones sharper.
OVERSAMPLE = 16
#: Word pairs that a task holds before it adds them up.
PAIRS_HELD = 2_000_000
#: What the driver and every worker can hold of a benchmark.
MAX_BENCHMARK_BYTES = 64 << 20
#: Documents are searched together until they have this many blocks.
GROUP_BLOCKS = 1 << 12
#: A passage this near to a piece, by cosine, is compared word by word.
LEAST_COSINE = 0.4
#: Share of an item's words that must recur in order.
LEAST_OVERLAP = 0.7
#: Share of the answer's words that must be there.
LEAST_ANSWER = 0.6

# A-Z become a-z; ASCII characters that are neither letters nor digits separate words.
_PLAIN = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; case of A-Z and punctuation don't count."""
    return (text or b"").translate(_PLAIN).split()


def common_subsequence(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit of an integer for each word of the item."""
    places: dict[bytes, int] = {}
    for k, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << k
    free = full = (1 << len(item)) - 1
    for w in words:
        met = free & places.get(w, 0)
        if met:
            free = ((free + met) | (free - met)) & full
    return len(item) - free.bit_count()


def numbered(words: Iterable[bytes]) -> dict[bytes, int]:
    return {w: k for k, w in enumerate(sorted(set(words)))}


def _passages(words: list[bytes], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """(passage, word number) for the known words of each passage; passage k is blocks k and k + 1."""
    found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
    place = np.flatnonzero(found >= 0)
    block, word = place // BLOCK_WORDS, found[place]
    later = block > 0
    return np.concatenate([block, block[later] - 1]), np.concatenate([word, word[later]])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def passage_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many passages of all documents each word occurs, and the number of passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, passages = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text.as_py())
                passage, word = _passages(words, vocabulary)
                once = np.unique(passage.astype(np.int64) * len(counts) + word)
                counts += np.bincount(once % max(1, len(counts)), minlength=len(counts))
                passages += -(-len(words) // BLOCK_WORDS)
        yield pa.record_batch({"word": pa.array([-1, *np.flatnonzero(counts)]), "n": pa.array([passages, *counts[counts > 0]])})

    rows = _texts(docs).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[word[word >= 0]] = n[word >= 0]
    return counts, int(n[word < 0].sum())


def _rows(passage: np.ndarray, word: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the words' factors by passage: the passages, their sums, and for each word its passage's row."""
    order = np.argsort(passage, kind="stable")
    passage, word = passage[order], word[order]
    first = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    row = np.repeat(np.arange(len(first)), np.diff(first, append=len(passage)))
    return passage[first], np.add.reduceat(factors[word], first, axis=0), np.stack([word, row])


def shared_passages(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(word, other, n): in how many passages two words of the vocabulary stand together, repeats multiplied.

    This is A'A for the matrix A of all passages, and its size depends on the
    vocabulary, not on the documents.  A passage has few words, so its pairs
    are few too; tasks add up their own before anything is shuffled.
    """
    size = len(vocabulary)

    def added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        pair, at = np.unique(np.concatenate(pairs), return_inverse=True)
        return [pair], [np.bincount(at, np.concatenate(counts), len(pair)).astype(np.int64)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for _, texts in _groups(batch):
                found = [_passages(words, vocabulary) for words in texts]
                base = np.cumsum([0, *(p.max(initial=-1) + 1 for p, _ in found)])
                passage, word = (np.concatenate(x) for x in ([p + b for (p, _), b in zip(found, base)], [w for _, w in found]))
                order = np.argsort(passage, kind="stable")
                passage, word = passage[order], word[order].astype(np.int64)
                first, last = np.searchsorted(passage, passage), np.searchsorted(passage, passage, "right")
                each = last - first
                other = np.arange(each.sum()) + np.repeat(first - np.cumsum(each) + each, each)
                pairs.append(np.repeat(word, each) * size + word[other])
                counts.append(np.ones(len(other), np.int64))
                held += len(other)
                if held > PAIRS_HELD:
                    (pairs, counts), held = added(pairs, counts), 0
        (pair,), (count,) = added(pairs, counts)
        for k in range(0, len(pair), 1 << 16):
            word, other = np.divmod(pair[k : k + (1 << 16)], size)
            yield pa.record_batch({"word": word, "other": other, "n": count[k : k + (1 << 16)]})

    counted = _texts(docs).mapInArrow(run, "word long, other long, n long")
    return materialize(counted.groupBy("word", "other").agg(F.sum("n").alias("n")), "shared-passages")


def _product(matrix: DataFrame, block: np.ndarray) -> np.ndarray:
    """The matrix of (word, other, n) entries times a (word, column) block; each task multiplies its own entries."""
    size, width = block.shape
    columns = np.ascontiguousarray(block.T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, size))
        for batch in batches:
            word, other, n = (batch[c].to_numpy() for c in ("word", "other", "n"))
            for row, column in zip(total, columns):
                row += np.bincount(word, n * column[other], size)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch({"word": pa.array(used), **{f"c{k}": pa.array(row[used]) for k, row in enumerate(total)}})

    names = [f"c{k}" for k in range(width)]
    shares = matrix.mapInArrow(run, ", ".join(["word long", *(f"{c} double" for c in names)]))
    table = shares.groupBy("word").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
    product = np.zeros((size, width))
    product[table["word"].to_numpy()] = np.stack([table[c].to_numpy() for c in names], axis=1)
    return product


def latent_basis(matrix: DataFrame, idf: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all passages, as a (word, rank) array.

    ``matrix`` comes from :func:`shared_passages`.  A randomised singular value
    decomposition: random columns, some more than asked for, are multiplied
    twice to bring out the leading directions, and the small matrix that remains
    in their span is decomposed exactly.
    """
    times = lambda block: _product(matrix, block * idf[:, None]) * idf[:, None]
    width = min(rank + OVERSAMPLE, len(idf))
    block = np.random.default_rng(5).standard_normal((len(idf), width))
    for _ in range(2):
        block = np.linalg.qr(times(block))[0]
    _, turn = np.linalg.eigh(block.T @ times(block))
    return (block @ turn[:, ::-1][:, :rank]).astype(np.float32)


@dataclass
class Item:
    """A benchmark item: its words in order and as a set, and those that its answer must share with a passage."""

    item_id: int
    words: list[bytes]
    known: set[bytes]
    answer: set[bytes]


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[list[bytes]]]]:
    """The documents of a batch with their words, a few thousand blocks at a time."""
    ids, texts, blocks = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        ids.append(doc_id)
        texts.append(words_of(text.as_py()))
        blocks += -(-len(texts[-1]) // BLOCK_WORDS)
        if blocks >= GROUP_BLOCKS:
            yield ids, texts
            ids, texts, blocks = [], [], 0
    if ids:
        yield ids, texts


class SharedWords:
    """Which pieces share at least ``least`` of their search words with a passage."""

    def __init__(self, keys: list[list[int]], least: list[int], words: int):
        word = np.array([w for ws in keys for w in ws])
        order = np.argsort(word, kind="stable")
        self.piece = np.repeat(np.arange(len(keys)), [len(ws) for ws in keys])[order]
        self.first = np.searchsorted(word[order], np.arange(words + 1))
        self.least = np.array(least)

    def pairs(self, word: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, piece) of all that share enough; word and row are the words found and the rows of their passages."""
        words, pieces = len(self.first) - 1, len(self.least)
        row, word = np.divmod(np.unique(row * words + word), words)
        first, count = self.first[word], self.first[word + 1] - self.first[word]
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        pair, shared = np.unique(np.repeat(row, count) * pieces + self.piece[at], return_counts=True)
        return np.divmod(pair[shared >= self.least[pair % pieces]], pieces)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """(doc_id, item_id, cosine, overlap): one row for each document and benchmark item that it holds.

    benchmark has item_id, text and, if known, answer.  It is the query set: it
    is held in memory, and every passage of every document is searched.  A
    benchmark of more than MAX_BENCHMARK_BYTES is refused; search it in parts.
    overlap is the share of the item's words that recur in order.  Where an item
    has an answer, the answer's words must be in the passage too.  Null or empty texts and items hold and match
    nothing.  Repeated rows of a document are reported once; repeated items each.
    Other columns are ignored; empty tables give an empty result.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search at most {MAX_BENCHMARK_BYTES} at a time")
    items = [
        (r.item_id, words_of(r.text), words_of(r.answer))
        for r in benchmark.select("item_id", F.col("text").cast("binary"), answer.cast("binary").alias("answer")).collect()
    ]
    items = [(i, words, answer) for i, words, answer in items if len(words)]
    schema = "doc_id long, item_id long, cosine double, overlap double"
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    every = numbered(w for _, words, _ in items for w in words)
    counts, passages = passage_counts(docs, every)

    def search_words(words: list[bytes]) -> tuple[list[bytes], int]:
        """The rarest words of a piece that any document uses, and how many of them a copy of it shares at least."""
        unknown = sum(not counts[every[w]] for w in words)
        replaced = max(0, int((1 - least_overlap) * len(words) + 1e-9) - unknown)
        keys = sorted({w for w in words if counts[every[w]]}, key=lambda w: (counts[every[w]], w))[: replaced + SHARED_WORDS]
        return keys, max(1, len(keys) - replaced)

    pieces = []
    for k, (_, words, _) in enumerate(items):
        cuts = np.linspace(0, len(words), -(-len(words) // PIECE_WORDS) + 1).astype(int)
        pieces += [(k, *found) for a, b in zip(cuts, cuts[1:]) if (found := search_words(words[a:b]))[0]]
    if not pieces:
        return docs.sparkSession.createDataFrame([], schema)
    vocabulary = numbered(w for _, keys, _ in pieces for w in keys)
    idf = np.log((1 + passages) / (1 + counts[[every[w] for w in vocabulary]])).astype(np.float32) + 1
    factors = latent_basis(shared_passages(docs, vocabulary), idf) * idf[:, None]
    keys = [[vocabulary[w] for w in keys] for _, keys, _ in pieces]
    wanted = _unit(np.stack([factors[k].sum(axis=0) for k in keys]))
    sharing = SharedWords(keys, [least for *_, least in pieces], len(vocabulary))
    owner = [k for k, *_ in pieces]
    sought = [Item(i, words, set(words), set(answer)) for i, words, answer in items]

    def leaks(texts: list[list[bytes]]) -> Iterator[tuple[int, int, float, float]]:
        """(place of the text, item_id, cosine, overlap) of the items in several texts."""
        first = np.cumsum([0, *(-(-len(t) // BLOCK_WORDS) for t in texts)])
        found = [_passages(t, vocabulary) for t in texts]
        passage, word = np.concatenate([p + b for (p, _), b in zip(found, first)]), np.concatenate([w for _, w in found])
        if not len(word):
            return
        passage, sums, (word, row) = _rows(passage, word, factors)
        place = np.searchsorted(first, passage, "right") - 1
        block = passage - first[place]
        shared_row, shared_piece = sharing.pairs(word, row)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for start in range(0, len(passage), 4096):
            cosine = _unit(sums[start : start + 4096]) @ wanted.T
            near = cosine >= LEAST_COSINE
            here = slice(*np.searchsorted(shared_row, (start, start + 4096)))
            near[shared_row[here] - start, shared_piece[here]] = True
            for p, q in zip(*(x.tolist() for x in np.nonzero(near))):
                item, text, at = sought[owner[q]], texts[place[start + p]], int(block[start + p]) * BLOCK_WORDS
                around = text[max(0, at - len(item.words)) : at + 2 * BLOCK_WORDS + len(item.words)]
                absent = len(item.known) - len(item.known.intersection(around))
                if len(item.words) - absent < least_overlap * len(item.words):
                    continue
                if len(item.answer.intersection(around)) < LEAST_ANSWER * len(item.answer):
                    continue
                overlap = common_subsequence(item.words, around) / len(item.words)
                if overlap >= least_overlap:
                    leak = int(place[start + p]), owner[q]
                    best[leak] = max(best.get(leak, (-1.0, 0.0)), (overlap, float(cosine[p, q])))
        for (text, k), (overlap, cosine) in best.items():
            yield text, sought[k].item_id, min(1.0, cosine), overlap

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(ids[text], *leak) for ids, texts in _groups(batch) for text, *leak in leaks(texts)]
            columns = list(zip(*rows)) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "cosine", "overlap"])

    found = _texts(docs).mapInArrow(run, schema)
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns stay as they are.

    Documents are dropped by doc_id: those without one stay, and rows that repeat one go together.
    """
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
