"""Mixing, sharding, token files and chat formatting: exact counts and round trips."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import chat, mixing, sharding, token_files
from ledgerlens.session import scratch_path

TEXTS = [None, "", "one", " two  words\n", "a\n \nb   c  ", "<|endoftext|> x", "Ünïcödé 字 \u3000 y", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def docs(spark, count=400):
    rows = [(k, TEXTS[k % 7] if k % 5 else "w " * (k % 90), [None, "a", "b", "é"][min(k % 7, 3)], "x", 0) for k in range(count)]
    return spark.createDataFrame([*rows, (count, TEXTS[7], "a", "x", 0)], "doc_id long, text string, source string, shard string, slot int")


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 3, 1, 2, 3 share 450 words: a is full at 20 and null at 180, then b and c have 250 at 1 to 2.
    assert got == pytest.approx({"a": 20, "b": 250 / 3, "c": 500 / 3, None: 180})


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 230.0, "d": 0.0}
    table = spark.createDataFrame([(s, 1000, t) for s, t in targets.items()], "source string, source_size long, target double")
    for words in (100, 64, 7):
        blocks = -(-1000 // words)
        quotients = sorted(((-t / (2 * k + 1), s) for s, t in targets.items() for k in range(blocks)))[:blocks]
        expected = {s: sum(q[1] == s for q in quotients) for s in targets}
        assert {r.source: r.blocks for r in mixing.block_quotas(table, words).collect()} == expected


def test_mix_meets_its_targets_and_agrees_on_reruns(spark):
    rows = mixing.mix_sources(docs(spark), block_words=8).collect()
    assert len(rows) == 401 and rows == mixing.mix_sources(docs(spark), block_words=8).collect()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 8
    mixed = mixing.mixed_documents(docs(spark), block_words=8)
    assert mixed.columns == docs(spark).columns and mixed.count() > 0
    assert mixing.mix_sources(docs(spark).limit(0)).count() == 0


def test_blocks_are_dealt_to_shards_evenly(spark):
    table = spark.createDataFrame([(k, "w " * (k % 9), "ab"[k % 2]) for k in range(400)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(table, block_words=8, shards=5).collect()
    assert all(len(r.mix_shards or []) == -(-r.taken // max(r.size, 1)) for r in rows)
    for source in {r.source_size for r in rows}:  # also where a source is taken twice
        assert {s for r in rows if r.source_size == source for s in r.mix_shards or []} == set(range(5))
    quotas = spark.createDataFrame([("a", 12), ("b", 3), (None, 0)], "source string, blocks long")
    shares = mixing.shard_quotas(quotas, 5).groupBy("source").pivot("shard").sum("blocks").collect()
    assert {r.source: sum(r[1:]) for r in shares} == {"a": 12, "b": 3, None: 0} and all(max(r[1:]) - min(r[1:]) <= 1 for r in shares)


def test_the_mix_does_not_depend_on_the_order_of_rows(spark):
    rows = [(k % 3 or None, "w " * (1 + k % 17), "a" if k % 2 else "b") for k in range(60)]
    schema = "doc_id long, text string, source string"
    first, again = (sorted((r.size, r.taken, r.source_size) for r in mixing.mix_sources(spark.createDataFrame(r, schema), block_words=3).collect()) for r in (rows, rows[::-1]))
    assert first == again
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, schema), block_words=3)
    assert {r.doc_id for r in mixed.collect()} == {None, 1, 2}


def test_shards_hold_every_row_once_in_even_numbers(spark):
    rows = sharding.write_shards(docs(spark), scratch_path(spark, f"t-shards-{uuid.uuid4().hex}"), shards=7, bucket_bytes=2000)
    table = sorted((r.shard, r.slot, r.doc_id, r.text) for r in rows.collect())
    assert sorted(r[2:] for r in table if r[2] % 7) == sorted((r.doc_id, r.text) for r in docs(spark).collect() if r.doc_id % 7)
    counts = [sum(r[0] == s for r in table) for s in range(7)]
    assert sum(counts) == 401 and max(counts) - min(counts) <= 1
    assert [r[1] for r in table] == [k for n in counts for k in range(n)]
    assert [r[2] for r in table] != sorted(r[2] for r in table)
    digest = {r.doc_id: r for r in sharding.shard_digest(rows).collect()}
    assert digest[1].size == 8 and digest[1].text_crc32 == 0 and digest[400].text_crc32 == zlib.crc32(TEXTS[7].encode())
    assert sharding.write_shards(docs(spark).limit(0), scratch_path(spark, f"t-none-{uuid.uuid4().hex}")).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, tokenizer):
    path = scratch_path(spark, f"t-tokens-{uuid.uuid4().hex}")
    parts = token_files.write_token_files(docs(spark), path, tokenizer, part_bytes=5000)
    assert parts.count() > 1
    own, at = token_files.Tokenizer.from_file(tokenizer), 0
    texts = {r.doc_id: r.text or "" for r in docs(spark).collect()}
    for r in sorted(token_files.token_digest(path, parts).collect()):
        ids = own.encode(texts[r.doc_id], add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    empty = scratch_path(spark, f"t-no-tokens-{uuid.uuid4().hex}")
    assert token_files.token_digest(empty, token_files.write_token_files(docs(spark).limit(0), empty, tokenizer)).count() == 0


def test_texts_encoded_together_have_the_ids_of_each_alone(tokenizer):
    encoder, pick = token_files.WordEncoder(tokenizer), random.Random(7)
    pieces = ["a", "the", "'s", "12", "!", "é", "字", "Ġ", " ", " ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c", "<|endoftext|>"]
    texts = ["", " ", *("".join(pick.choices(pieces, k=pick.randrange(16))) for _ in range(2000))]
    for some in (texts, texts[:1], texts[-1:]):
        ids, sizes = encoder.encode(pa.array(some), token_files.END_ID)
        found = np.split(np.frombuffer(ids, encoder.dtype), np.cumsum(sizes))
        alone = encoder.tokenizer.encode_batch(some, add_special_tokens=False)
        assert [x.tolist() for x in found] == [*(e.ids + [token_files.END_ID] for e in alone), []]


def test_batches_are_joined_and_cut_by_their_texts_size():
    rows = [pa.record_batch({"text": pa.array([x * 10] * n, pa.string())}) for x, n in (("a", 3), ("b", 0), ("c", 40), ("d", 2))]
    cut = list(token_files._of_size(rows, 180))  # a row counts 18 bytes
    assert [len(x) for x in cut] == [10, 10, 10, 10, 5]
    assert pa.Table.from_batches(cut).to_pydict() == pa.Table.from_batches(rows).to_pydict()


def test_escaping_is_reversible_and_leaves_no_control_string():
    for text in ("</s>", "<\\/s>", "a [INST] b [\\\\/INST] <|end|><|turn|>", "<|end", "\\</s>\\"):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(m in chat.escape(text) for m in chat.MARKS + chat.FOREIGN_MARKS)


def test_conversations_are_read_back_unchanged(spark, tokenizer):
    # Made-up turns; some consist of control strings.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok <|end|>"), (1, 0, "user", "<|turn|>hi"), (1, 2, "assistant", None),
        (1, 3, "assistant", " é字"), (2, None, None, None), (3, 0, "user", "same"), (3, 0, "user", "same"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("ids", F.lit("x"))
    formatted = chat.format_conversations(turns, tokenizer)
    own, reserved = chat.load_tokenizer(tokenizer)
    read = {r.conv_id: list(chat.read_turns(np.array(r.ids), own, reserved)) for r in formatted.collect()}
    assert read[1] == [("user", "<|turn|>hi"), ("assistant", "</s>[INST] ok <|end|>"), ("assistant", ""), ("assistant", " é字")]
    assert read[2] == [("", "")] and read[3] == [("user", "same")] * 2
    digest = {r.conv_id: r for r in chat.conversation_digest(formatted, tokenizer).collect()}
    assert digest[1].n_turns == 4 and digest[1].loss_chars == len("</s>[INST] ok <|end|> é字") and digest[3].loss_chars == 0
    assert chat.format_conversations(turns.limit(0), tokenizer).count() == 0
