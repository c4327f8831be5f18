"""Write documents as flat files of token ids, and read them back memory-mapped.

A token store is a folder of parts in ascending doc_id order.  Part k has three
little-endian files: ``ids-k.bin`` (the ids of its documents one after another,
16 bits each when the vocabulary fits, else 32), ``starts-k.bin`` (64-bit: where
each document begins in the part, and the part's end) and ``docs-k.bin`` (64-bit
doc_ids).  The ``parts`` table adds each part's place in the whole store, a
prefix sum of the parts' lengths.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load_table

END_ID = 2
PART_BYTES = 64 << 20
#: A larger store has larger parts, not more of them.
MAX_PARTS = 20_000
#: Texts of about so many bytes are encoded together.
ENCODE_BYTES = 32 << 20
#: Words that the tokenizer gets in one piece.
JOINED_WORDS = 2_000
#: Stands for a null doc_id in the files.
NO_ID = -(1 << 63)


def _flags(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class WordEncoder:
    """Encodes many whole texts at once, asking the tokenizer only once for each word in them.

    A byte-level tokenizer never joins what stands before a space with what
    follows, so a text may be cut before every space whose next character is
    not white space.  Texts with other runs of white space are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        tokens = map(self.tokenizer.id_to_token, range(size))
        self.opens_word = np.array([(t or "").startswith("Ġ") for t in tokens])  # the tokenizer's sign for a space

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype) for e in encoded]

    def _words(self, words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of words that follow a space, one word after another, and the number of ids of each."""
        ids = [self._whole([" " + " ".join(words[k : k + JOINED_WORDS].to_pylist())])[0] for k in range(0, len(words), JOINED_WORDS)]
        sizes = [np.diff(np.flatnonzero(self.opens_word[found]), append=len(found)) for found in ids]
        return ids, np.concatenate([np.zeros(0, np.int64), *sizes])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[pa.Buffer, np.ndarray]:
        """The ids of all texts, one text after another and each with end_id behind it, and the number of ids of each text."""
        cut = pc.split_pattern(texts.cast(pa.large_string()), " ")
        coded, starts = cut.flatten().dictionary_encode(), np.cumsum([0, *pc.list_value_length(cut).to_numpy()])
        codes, words, first = coded.indices.to_numpy(), coded.dictionary, starts[:-1]
        del cut, coded  # as large as the texts
        # An empty word, or white space at its start, shows a run of white space.
        spaced = _flags(pc.or_(pc.equal(words, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(words, 0, 1))))[codes]
        spaced[first] = False
        whole = np.add.reduceat(spaced, first, dtype=np.int64) > 0
        follows = ~np.repeat(whole, np.diff(starts))
        follows[first] = False
        used = np.zeros(len(words), bool)
        used[codes[follows]] = True
        ends_spaced = _flags(pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1)))
        joined, alone = np.flatnonzero(used & ~ends_spaced), np.flatnonzero(used & ends_spaced)
        ids, sizes = self._words(words.take(pa.array(joined)))
        # What a text begins with, or all of it, has no space before it.
        heads = pc.if_else(pa.array(whole), texts, words.take(pa.array(codes[first])).cast(texts.type)).to_pylist()
        rest = [*self._whole([" " + w for w in words.take(pa.array(alone)).to_pylist()]), *self._whole(heads), np.array([end_id], self.dtype)]
        # Entries of the pool: joined words, words alone, heads, the end.
        at = np.cumsum([0, *sizes, *map(len, rest)]) * self.dtype.itemsize
        pool = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.concatenate([*ids, *rest]))])
        entry = np.zeros(len(words), np.int64)
        entry[joined], entry[alone] = np.arange(len(joined)), len(joined) + np.arange(len(alone))
        order = entry[codes]
        order[first] = len(joined) + len(alone) + np.arange(len(texts))
        follows[first] = True
        ends = np.cumsum(np.add.reduceat(follows, first, dtype=np.int64))
        taken = pool.take(pa.array(np.insert(order[follows], ends, len(pool) - 1)))
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]
        return taken.buffers()[2], np.diff(offsets[ends + np.arange(1, len(ends) + 1)], prepend=0) // self.dtype.itemsize


@lru_cache(1)
def worker_encoder(path: str) -> WordEncoder:
    """This Python worker's encoder, kept from task to task."""
    return WordEncoder(path)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path.removeprefix("file:")))


def _of_size(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the row that brings their texts to ``size`` bytes."""
    held, at = [], 0
    for batch in batches:
        total = at + np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 8, dtype=np.int64)
        start = 0
        for stop in np.flatnonzero(np.diff(total // size, prepend=at // size)) + 1:
            yield pa.concat_batches([*held, batch[start:stop]])
            held, start = [], stop
        if start < len(batch):
            held.append(batch[start:])
        at = int(total[-1]) if len(total) else at
    if held:
        yield pa.concat_batches(held)


def _write_part(path: str, tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, folder) = worker_encoder(tokenizer_path), _file_system(path)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = [f"{folder}/{kind}-{part:06d}.bin" for kind in ("ids", "starts", "docs")]
        at, count = 0, 0
        # Each attempt writes files of its own and renames them when they are whole, so a repeated task does no harm.
        ids, starts, docs = (store.open_output_stream(f"{n}.{attempt}") for n in names)
        for batch in _of_size(batches, ENCODE_BYTES):
            docs.write(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            count += len(batch)
            encoded, sizes = encoder.encode(batch["text"], end_id)
            starts.write((at + np.cumsum(sizes) - sizes).astype("<u8").tobytes())
            at += int(sizes.sum())
            ids.write(encoded)
        starts.write(np.array([at], "<u8").tobytes())
        for name, stream in zip(names, (ids, starts, docs)):
            stream.close()
            store.move(f"{name}.{attempt}", name)
        yield pa.record_batch({"part": [part], "n_docs": [count], "n_tokens": [at], "width": [encoder.dtype.itemsize]})

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, part_bytes: int = PART_BYTES) -> DataFrame:
    """Encode all texts into a token store at ``path`` and return its parts table.

    ``path`` must be a folder that driver and executors share.  Every document
    gets end_id after its ids; null counts as empty.  Documents stand in
    ascending doc_id order, null ids first; rows that repeat a doc_id are all
    written.  Other columns are ignored; an empty table gives no documents.
    """
    store, folder = _file_system(path)
    store.create_dir(folder)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = min(MAX_PARTS, int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = rows.mapInArrow(_write_part(path, tokenizer_path, end_id), "part long, n_docs long, n_tokens long, width long")
    written.write.parquet(f"{path}/written")
    written = docs.sparkSession.read.schema(written.schema).parquet(f"{path}/written")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    bases.write.parquet(f"{path}/parts")
    return docs.sparkSession.read.schema(bases.schema).parquet(f"{path}/parts")


def _mapped(path: str, name: str, dtype: str) -> np.ndarray:
    """A file of the store as an array: memory-mapped on a mounted folder, else read from the remote store."""
    store, folder = _file_system(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{folder}/{name}", dtype, "r") if os.path.getsize(f"{folder}/{name}") else np.zeros(0, dtype)
    with store.open_input_file(f"{folder}/{name}") as file:
        return np.frombuffer(file.read(), dtype)


def token_digest(path: str, parts: DataFrame) -> DataFrame:
    """Read a token store back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of its ids as 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = f"{row['part']:06d}.bin"
                ids, starts, docs = _mapped(path, f"ids-{part}", f"<u{row['width']}"), _mapped(path, f"starts-{part}", "<u8"), _mapped(path, f"docs-{part}", "<i8")
                at = starts.tolist()
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at, at[1:])]
                yield pa.record_batch({
                    "doc_id": pa.array(docs, mask=np.asarray(docs == NO_ID)), "start": pa.array(starts[:-1].astype(np.int64) + row["base"]),
                    "n_tokens": pa.array(np.diff(starts.astype(np.int64))), "ids_crc32": pa.array(sums, pa.int64()),
                })

    spread = parts.repartitionByRange(max(1, parts.count()), "part")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, with the tokenizer in the folder that TOKENIZER_DIR names, and read them back."""
    path = scratch_path(spark, f"tokens-{uuid.uuid4().hex[:12]}")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digest(path, write_token_files(load_table(spark, root, "documents"), path, tokenizer))
