"""Licence signatures: every rule, overlaps, and word positions."""

import re

import pytest

from ledgerlens.llm.licenses import KINDS, RULES_FILE, find_licenses, license_summary, read_rules, scan_licenses, unsuppressed

RULES = read_rules(RULES_FILE.read_text(encoding="utf-8"))
DOCS = "doc_id long, text string"


def labels(text: str) -> list[str]:
    return sorted({label for label, _, _, _, kept in find_licenses(text.encode(), RULES)[1] if kept})


def test_rules_are_well_formed():
    assert len(RULES) > 200 and {r.kind for r in RULES} == set(KINDS)
    assert not [r for r in RULES if r.keyword not in r.expression.pattern]


@pytest.mark.parametrize(("text", "found"), [
    ("SPDX-License-Identifier: MIT", ["mit"]),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"]),
    ("under the GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
    ("under the GNU General Public License, version 3.", ["gpl", "gpl-3.0"]),
    ("Licensed under CC BY-NC 4.0", ["cc-by", "cc-by-nc-4.0"]),
    ("Creative Commons Attribution-ShareAlike 3.0", ["cc-by-sa"]),
    ("Apache License, Version 2.0", ["apache", "apache-2.0"]),
    ("a 3-clause BSD license", ["bsd", "bsd-3-clause"]),
    ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
    ("All rights reserved.", ["proprietary"]),
    ("summit license, permit licenses and apache licenses", []),
    ("éapache license", []),
])
def test_labels(text, found):
    assert labels(text) == found


def test_contained_detections_yield_to_better_ones():
    # (rank, first, last): a better rank wins whatever its length; of one rank, the longer and then the earlier.
    assert unsuppressed([(1, 0, 9), (0, 2, 5), (1, 2, 4), (1, 8, 12)]) == {0, 1, 3}
    assert unsuppressed([(0, 0, 3), (0, 0, 3), (1, 0, 3), (1, 0, 4)]) == {0, 3}
    assert unsuppressed([]) == set()


def test_family_names_by_brute_force(spark):
    # Texts made up for the test.
    texts = ["The MIT License! mit\tlicense", None, "", "... ", "x" * 100_000 + " Apache\nLicense 2.0 " + "word " * 50_000 + "cc BY", "CC BY CC BY-SA", "MIT Licenseé"]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, "mit license", 1, "x")] * 2, DOCS + ", n_words int, labels string")
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    wanted = []
    for doc_id, text in [*enumerate(texts), (None, "mit license"), (None, "mit license")]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in hits]
        wanted.append((doc_id, len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))))
    out = license_summary(scan_licenses(docs)).collect()
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)[:6]) for r in out)
    assert all(set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in out)
    assert license_summary(scan_licenses(docs.limit(0))).count() == 0
