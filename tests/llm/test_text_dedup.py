"""Near- and exact-duplicate groups against brute force, with null, empty, repeated and very long texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from ledgerlens.llm import exact_dedup, simhash
from ledgerlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, size string"  # the last two clash with result columns


def made_up_texts(seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [None, "", " \t", "one", "Two words", "a  b\tc", "a b c", " a b c", "a b c ", "É x y z", "\u00a0a b c"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 60, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([1, 4])):
            other = list(base)
            other[rng.randrange(len(other))] = rng.choice(words)
            texts += [" ".join(other), "\n".join(base)]
    return texts + [" ".join(rng.choices(words, k=70_000))] * 2


def frame(spark, texts):
    rows = [(3 * k + 2, t, "x", "y") for k, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    group = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def test_simhash_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {3 * k + 2: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: r.component_id for k, r in got.items()} == groups
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())


def test_a_bucket_cut_into_cells_loses_no_link(spark):
    rng = random.Random(5)
    codes = {rng.getrandbits(6) | rng.getrandbits(4) << 40 for _ in range(300)}
    nodes = dict(enumerate(codes))
    table = spark.createDataFrame(list(nodes.items()), "node long, code long")
    links = simhash.fingerprint_links(table, 2, cell_rows=20)
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = smallest_reachable(list(nodes), lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 2)
    assert all(found.get(n, n) == g for n, g in groups.items())


def test_components_of_long_chains_and_repeated_links(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 1 for k in range(1, 41)}, 90: 90, 100: 90}


def check_exact(docs, texts, **options):
    plain = {3 * k + 2: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in enumerate(texts)}
    rows = exact_dedup.exact_groups(docs, **options).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [k for k, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_exact_groups_equal_brute_force(spark):
    texts = made_up_texts(3)
    check_exact(frame(spark, texts), texts)


def test_huge_texts_are_hashed_in_pieces(spark):
    texts = [*made_up_texts(4), "a b", "a  b", "ab" * 32, "ab" * 32 + " ", "é " * 300]
    check_exact(frame(spark, texts), texts, piece_bytes=64)
    pieces, whole = (exact_dedup.fingerprints(frame(spark, texts), piece_bytes=n).collect() for n in (64, 1 << 30))
    assert sorted(pieces) == sorted(whole)


def test_rows_that_share_a_doc_id_or_have_none(spark):
    rows = [(1, "a"), (1, "b"), (1, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = [(1, 1, 2, True), (1, 1, 2, True), (1, 1, 3, True), (2, 1, 3, False), (3, 3, 1, True), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, True)]
    for options in ({}, {"fingerprint": lambda text: 0}):
        found = [tuple(r)[:4] for r in exact_dedup.exact_groups(docs, **options).collect()]
        assert sorted(found, key=str) == sorted(wanted, key=str)


def test_near_duplicates_without_a_doc_id_stay(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (None, "one two three"), (None, "else")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [(0, "else"), (0, "one two three"), (1, "one two three")]


def test_buckets_are_searched_some_at_a_time():
    rng = np.random.default_rng(2)
    bucket = np.sort(rng.integers(-5, 5, 3000))
    code, node = rng.integers(0, 1 << 10, 3000), np.arange(3000)
    batches = [pa.record_batch({"bucket": bucket[k : k + 70], "code": code[k : k + 70], "node": node[k : k + 70]}) for k in range(0, 3000, 70)]
    found, whole = ([r for b in simhash._bucket_links(1, step)(iter(batches)) for r in b.to_pylist()] for step in (100, 10_000))
    assert found == whole and found


def test_different_texts_with_one_fingerprint_stay_apart(spark):
    texts = ["ab cd", "cd ab", "ab  cd", "ab ce", None, ""]
    check_exact(frame(spark, texts), texts, fingerprint=lambda text: 0)


def test_chunk_fingerprints_combine_to_that_of_the_whole():
    text = np.random.default_rng(1).integers(0, 256, 50_000, np.uint8).tobytes()
    cut = 12_345
    left, right = text[:cut], text[cut : cut + 9_000]
    whole = exact_dedup.combine(exact_dedup.chunk_fingerprint(left), cut, exact_dedup.chunk_fingerprint(right))
    assert whole[0] << 31 | whole[1] == exact_dedup.text_fingerprint(left + right)
    modulus, base = exact_dedup.POLYNOMIALS[0]
    assert exact_dedup.text_fingerprint(text) >> 31 == sum(b * pow(base, k, modulus) for k, b in enumerate(text)) % modulus


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.simhash_groups(none).count() == 0 == exact_dedup.exact_groups(none).count()
