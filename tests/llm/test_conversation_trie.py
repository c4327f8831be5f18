"""The conversation trie against one built in memory."""

import hashlib
from collections import defaultdict

from ledgerlens.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def trie_in_memory(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and m != n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_one_built_in_memory(spark):
    # Conversations made up for the test: copies, proper prefixes, empty texts and ids of several digits.
    conversations = {
        1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        2: [("user", "hi"), ("assistant", "hello")],
        3: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        10: [("user", "hi"), ("assistant", "")],
        11: [("system", "hi")],
        200: [("user", "hi"), ("assistant", "hello"), ("user", "größe")],
        201: [],
        202: [],
        300: [("user", "a" * 5000)] * 40,
    }
    rows = [(c, t, role, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert len(out) == len({tuple(r) for r in out})
    assert {tuple(r) for r in out} == trie_in_memory(conversations)


def test_many_copies_end_in_one_list(spark):
    ids = [*range(5, 1000, 3), 12345]
    turns = spark.createDataFrame([(c, 0, "user", "same") for c in ids], TURNS)
    out = {r["depth"]: r for r in prefix_trie(turns).collect()}
    assert out[1]["ends_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert out[0]["ends_sha256"] == hashlib.sha256(b"").hexdigest()
    assert (out[1]["conv_id"], out[1]["n_convs"], out[0]["saved_tokens"]) == (5, len(ids), 4 * (len(ids) - 1))


def test_odd_turns(spark):
    # Null turns come first, repeated rows are turns of their own, rows without a conv_id do not count.
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 3, "user", "c"), (1, 3, "user", "c"), (None, 1, "user", "x")]
    odd = spark.createDataFrame([(*r, "clash") for r in rows], TURNS + ", node string")
    plain = {1: [("", "a"), ("user", "b"), ("user", "c"), ("user", "c")]}
    assert {tuple(r) for r in prefix_trie(odd).collect()} == trie_in_memory(plain)
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
