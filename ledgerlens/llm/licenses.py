"""Find licences in texts by ordered signature rules.

``license_rules.txt`` holds the rules: sentences of the licences, machine-readable
tags, names with and without a version.  A rule's expression is tried only on
texts that hold its keyword.  Where detections overlap, one that lies within
the words of another yields to it if that one's kind ranks higher or, within a
kind, if it is longer; "GNU Lesser General Public License 3" is then one
licence and not three.  Names of licence families are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import load_table

RULES_FILE = Path(__file__).with_name("license_rules.txt")
#: Kinds of rules, highest rank first, and how plainly each states the licence.
KINDS = {"text": 0.99, "tag": 0.95, "version": 0.9, "name": 0.8, "family": 0.7, "remark": 0.3}
FAMILY = "family"
#: ASCII bytes other than letters and digits separate words; A-Z become lower case.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
MANY_SPACES = re.compile(b"  +")


@dataclass(frozen=True)
class Rule:
    label: str
    kind: str
    keyword: bytes
    expression: re.Pattern[bytes]


def read_rules(lines: str) -> list[Rule]:
    """Rules in the format of ``license_rules.txt``, in order."""
    rules = []
    for line in lines.splitlines():
        if line and not line.startswith("#"):
            label, kind, keyword, expression = line.split(" | ", 3)
            whole_words = re.compile(b"(?<= )(?:" + expression.encode() + b")(?= )")
            rules.append(Rule(label, kind, keyword.encode(), whole_words))
    return rules


def plain_words(text: bytes | None) -> bytes:
    """The text's words in lower case, each between single spaces; non-ASCII characters are letters."""
    return MANY_SPACES.sub(b" ", b" " + (text or b"").translate(PLAIN) + b" ")


def unsuppressed(found: list[tuple[int, int, int]]) -> set[int]:
    """Positions of the (rank, first, last) detections that do not lie within one of higher rank, or a longer or earlier one of their own."""
    kept: list[int] = []
    for rank in sorted({rank for rank, _, _ in found}):
        own = [k for k, (of, _, _) in enumerate(found) if of == rank]
        reach, above = -1, set(kept)
        for k in sorted([*kept, *own], key=lambda k: (found[k][1], -found[k][2], found[k][0], k)):
            if k not in above and found[k][2] > reach:
                kept.append(k)
            reach = max(reach, found[k][2])
    return set(kept)


def find_licenses(text: bytes | None, rules: list[Rule]) -> tuple[int, list[tuple[str, str, int, int, bool]]]:
    """The number of words, and (label, kind, first word, last word, kept) of every detection."""
    words = plain_words(text)
    known = {keyword: keyword in words for keyword in dict.fromkeys(rule.keyword for rule in rules)}
    spots = [(rule, match.span()) for rule in rules if known[rule.keyword] for match in rule.expression.finditer(words)]
    if not spots:
        return max(0, words.count(b" ") - 1), []
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    first, last = (np.searchsorted(spaces, [span[side] for _, span in spots]).tolist() for side in (0, 1))
    ranks = list(KINDS)
    kept = unsuppressed([(ranks.index(rule.kind), a, b) for (rule, _), a, b in zip(spots, first, last)])
    rows = [(rule.label, rule.kind, a - 1, b - 1, k in kept or rule.kind == FAMILY) for k, ((rule, _), a, b) in enumerate(zip(spots, first, last))]
    return len(spaces) - 1, rows


DETECTIONS = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("kept", pa.bool_())]))


def scan_licenses(docs: DataFrame, rules: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_words and detections, an array of (label, kind, first_word, last_word, kept).

    Words are runs of ASCII letters, digits and non-ASCII characters, counted
    from 0; whole texts are read.  kept is false for a detection that yields to
    a better one.  ``rules`` replaces the text of ``license_rules.txt``.  A null
    text is empty.  Repeated rows and null ids are returned like others; other
    columns are ignored; an empty table gives an empty result.
    """
    lines = rules if rules is not None else RULES_FILE.read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = read_rules(lines)
        for batch in batches:
            found = [find_licenses(text.as_py(), ordered) for text in batch["text"]]
            names = [field.name for field in DETECTIONS.value_type]
            rows = [[dict(zip(names, row)) for row in spots] for _, spots in found]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array([n for n, _ in found], pa.int64()), "detections": pa.array(rows, DETECTIONS)})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    kind = "array<struct<label: string, kind: string, first_word: long, last_word: long, kept: boolean>>"
    return texts.mapInArrow(run, f"doc_id long, n_words long, detections {kind}")


def license_summary(scanned: DataFrame) -> DataFrame:
    """Labels of each document: those of licence families (base) and all, with a score.

    The score, from 0 to 1, says how plainly the text states a licence: 0 for
    none, nearly 1 for a sentence of the licence itself.
    """
    base = F.filter("detections", lambda d: d["kind"] == FAMILY)
    kept = F.filter("detections", lambda d: d["kept"])
    labels = lambda spots: F.concat_ws(",", F.array_sort(F.array_distinct(spots["label"])))
    strength = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept["kind"], lambda k: strength[k])), F.lit(0.0)).alias("score"),
    )


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences in all documents."""
    return license_summary(scan_licenses(load_table(spark, root, "documents")))
