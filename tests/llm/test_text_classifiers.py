"""Held-out accuracy of the classifiers, planted benchmark items, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import decontamination, language_id, quality, toxicity

ODD = [(90_001, None), (90_002, ""), (90_003, " \n"), (90_004, "123 %"), (90_005, "x"), (90_005, "x"), (90_006, "lorem " * 60_000)]


def odd_rows(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'x' as score", "'y' as label", "'z' as lang")


def tables(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize(
    ("target", "train", "score", "least"),
    [("quality", quality.train_quality, quality.score_quality, 0.93), ("toxic", toxicity.train_toxicity, toxicity.score_toxicity, 0.92)],
)
def test_labels_of_unseen_documents_are_found(spark, sf001, target, train, score, least):
    docs, labels = tables(spark, sf001)
    model = train(docs, labels.where("doc_id % 3 <> 1"))
    rows = score(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert sum(r.predicted == r[target] for r in rows) >= least * len(rows)
    odd = score(odd_rows(spark), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert score(odd_rows(spark).limit(0), model).count() == 0
    unlearned = train(docs, labels.limit(0))
    assert {r.score for r in score(odd_rows(spark), unlearned).collect()} == {0.5}


def test_toxic_documents_are_dropped_and_columns_kept(spark, sf001):
    docs, labels = tables(spark, sf001)
    model = toxicity.train_toxicity(docs, labels)
    flagged = {r.doc_id for r in toxicity.score_toxicity(docs, model).where("predicted = 1").collect()}
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - flagged


def test_languages_of_unseen_documents_are_found(spark, sf001):
    docs, _ = tables(spark, sf001)
    model = language_id.train_languages(docs.where("doc_id % 4 <> 2"))
    rows = language_id.identify_languages(docs, model).join(docs.where("doc_id % 4 = 2"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_rows(spark), model).collect()}
    assert [odd[90_000 + k].lang_pred == "und" for k in range(1, 7)] == [True] * 4 + [False] * 2
    nothing = language_id.train_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(odd_rows(spark), nothing).collect()} == {"und"}


def test_texts_without_letters_have_no_language(spark, sf001):
    model = language_id.train_languages(tables(spark, sf001)[0])
    texts = ["½", "5²", "Ⅷ ①", "", " 12!", None, "ß"]
    found = language_id.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True] * 6 + [False]


def test_copied_and_reworded_items_are_found_and_others_are_not(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.choice([2, 2, 6]))) for _ in range(4000)]
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([16, 40, 60, 130])] + [(4, None), (5, "")]
    docs, planted = [], set()
    for k in range(120):
        text = rng.choices(words, k=rng.choice([0, 50, 700]))
        if k % 4 == 0:
            item = items[k // 4 % 4]
            copy = item[1].upper().split() if k % 8 else [w for w in item[1].split() if rng.random() > 0.1]
            at = rng.randrange(len(text) + 1)
            text[at:at] = copy
            planted.add((k, item[0]))
        docs.append((k, " ".join(text)))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as cosine", "2 as item_id").union(odd_rows(spark).selectExpr("doc_id", "text", "1", "2"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()} == planted
    clean = decontamination.drop_leaks(table, benchmark)
    assert clean.columns == table.columns and clean.count() == table.count() - len(planted)
    assert decontamination.find_leaks(table.limit(0), benchmark).count() == 0 == decontamination.find_leaks(table, benchmark.limit(0)).count()
    answered = benchmark.selectExpr("*", "'nowhere to be found' as answer")
    assert decontamination.find_leaks(table, answered).count() == 0


def test_items_are_found_when_their_distinctive_words_were_replaced(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(2000)]
    copies = [rng.choices(words, k=n) for n in (20, 30, 45, 60)]
    # Every fifth word of an item is in no document: the copies have another word there.
    items = [(k, " ".join(f"only{k}x{i}" if i % 5 == 2 else w for i, w in enumerate(copy))) for k, copy in enumerate(copies)]
    texts = [rng.choices(words, k=300) for _ in range(40)]
    for k, copy in enumerate(copies):
        texts[9 * k][100:100] = copy
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(9 * k, k) for k in range(4)}
    assert all(0.75 <= r.overlap < 0.85 for r in found)


@pytest.mark.parametrize("count", [100, 600])
def test_every_copy_is_found_for_benchmarks_with_many_words(spark, count):
    rng = random.Random(count)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(10 * count)]
    items = [rng.choices(words, k=rng.choice([15, 30, 58])) for _ in range(count)]
    texts = []
    for k, item in enumerate(items):
        text, copy = rng.choices(words, k=150), list(item)
        if k % 2:  # the other copies have a quarter of their words replaced
            for at in rng.sample(range(len(copy)), len(copy) // 4):
                copy[at] = rng.choice(words)
        text[k % 150 : k % 150] = copy
        texts.append((k, " ".join(text)))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(count)}


def test_latent_directions_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    topics = [[f"t{t}w{k}" for k in range(6)] for t in range(5)]
    texts = [" ".join(rng.choice(topics[rng.integers(5)], 25)) for _ in range(200)]
    vocabulary = decontamination.numbered(w.encode() for words in topics for w in words)
    dense = np.zeros((200, len(vocabulary)))
    for row, text in zip(dense, texts):  # each text is one passage
        for word in text.split():
            row[vocabulary[word.encode()]] += 1
    idf = rng.uniform(1, 3, len(vocabulary))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.latent_basis(decontamination.shared_passages(docs, vocabulary), idf, rank=5)
    wanted = np.linalg.svd(dense * idf)[2][:5]
    assert np.allclose(np.abs(wanted @ found), np.eye(5), atol=1e-3)


def test_longest_common_subsequence_by_dynamic_programming():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontamination.common_subsequence(a, b) == best[-1][-1]
