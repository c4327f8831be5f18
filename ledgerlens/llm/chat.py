"""Format conversations as token sequences with a loss mask.

Each turn becomes ``TURN role TEXT text END``, where the three marks are
reserved ids above the tokenizer's vocabulary.  Role and text are encoded on
their own, so no text can produce a mark; control strings that occur in a text
are escaped as well, so that the rendered sequence stays unambiguous as plain
text.  The loss mask covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN, TEXT, END = 0, 1, 2
#: How the reserved ids read as text, in the order of their numbers above the vocabulary.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Other strings that chat templates treat as control; they are escaped in texts too.
FOREIGN_MARKS = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"
#: Turns that are encoded at a time.
STEP_ROWS = 500

# A control string with any number of backslashes after its first character: escaping adds one, unescaping takes one.
_CONTROL = re.compile("|".join(re.escape(m[0]) + r"\\*" + re.escape(m[1:]) for m in MARKS + FOREIGN_MARKS))
_ESCAPED = re.compile("|".join(re.escape(m[0]) + r"\\+" + re.escape(m[1:]) for m in MARKS + FOREIGN_MARKS))


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def load_tokenizer(path: str) -> tuple[Tokenizer, int]:
    """The tokenizer, with special strings read as ordinary text, and the first reserved id."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size()


def _encode_turns(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, reserved = load_tokenizer(path)
        for batch in (b.slice(k, STEP_ROWS) for b in batches for k in range(0, len(b), STEP_ROWS)):
            roles, texts = ([x or "" for x in batch[c].to_pylist()] for c in ("role", "text"))
            parts = [[e.ids for e in tokenizer.encode_batch_fast([escape(x) for x in column], add_special_tokens=False)] for column in (roles, texts)]
            ids = [[reserved + TURN, *role, reserved + TEXT, *text, reserved + END] for role, text in zip(*parts)]
            trained = [len(text) if role == TRAINED_ROLE else 0 for role, text in zip(roles, parts[1])]
            yield pa.record_batch({"conv_id": batch["conv_id"], "turn": batch["turn"], "ids": pa.array(ids, pa.list_(pa.int32())), "trained": pa.array(trained, pa.int32())})

    return run


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns that follow each other in a batch become one sequence; no id is copied."""
    for batch in batches:
        turns = batch["turns"]
        _, ids, trained = turns.flatten().flatten()
        ends = np.cumsum(pc.list_value_length(ids).to_numpy())
        change = np.zeros(ends[-1] + 1, np.int8)  # +1 where a trained text begins, -1 after it
        np.add.at(change, ends - 1 - trained.to_numpy(), 1)
        np.add.at(change, ends - 1, -1)
        last = np.cumsum(pc.list_value_length(turns).to_numpy()) - 1
        cuts = pa.array(np.append(0, ends[last]), pa.int32())
        mask = pa.array(np.cumsum(change[:-1], dtype=np.int8).astype(bool))
        yield pa.record_batch({"conv_id": batch["conv_id"], "ids": pa.ListArray.from_arrays(cuts, ids.flatten()), "loss_mask": pa.ListArray.from_arrays(cuts, mask)})


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """(conv_id, turn, role, text) rows -> one row per conversation: conv_id, ids, loss_mask.

    Turns follow each other by ``turn``, nulls first; rows that share a turn
    number, repeated rows too, are all kept, in the order of their ids.  A null
    role or text counts as empty.  Only turns of the role ``assistant`` are
    trained on.  Rows are encoded before they are gathered, so a conversation
    of any length is encoded in parallel.  Other columns are ignored; an empty
    table gives an empty result.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    encoded = rows.mapInArrow(_encode_turns(tokenizer_path), "conv_id long, turn long, ids array<int>, trained int")
    whole = encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "ids", "trained"))).alias("turns"))
    return whole.mapInArrow(_assemble, "conv_id long, ids array<int>, loss_mask array<boolean>")


def read_turns(ids: np.ndarray, tokenizer: Tokenizer, reserved: int) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that a formatted sequence holds."""
    begins, middles, ends = (np.flatnonzero(ids == reserved + mark) for mark in (TURN, TEXT, END))
    spans = [ids[a + 1 : b].tolist() for a, b, c in zip(begins, middles, ends)] + [ids[b + 1 : c].tolist() for b, c in zip(middles, ends)]
    texts = [unescape(x) for x in tokenizer.decode_batch(spans, skip_special_tokens=False)]
    return zip(texts[: len(begins)], texts[len(begins) :])


def conversation_digest(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per formatted conversation, what reading it back gives.

    n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of all text under the loss mask, unescaped) and
    formatted_chars (length of the sequence written as text, marks included).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, reserved = load_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for ids, mask in zip(batch["ids"], batch["loss_mask"]):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                turns = list(read_turns(ids, tokenizer, reserved))
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                trained = [ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2])]
                loss = "".join(map(unescape, tokenizer.decode_batch(trained, skip_special_tokens=False)))
                written = sum(len(escape(x)) for turn in turns for x in turn) + len(turns) * sum(map(len, MARKS))
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), written))
            columns = zip(*rows) if rows else [()] * 5
            names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch({"conv_id": batch["conv_id"], **{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)}})

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
