"""Members under several ids; all names and stays are made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import members

from ledgerlens.operators.member_identity import member_duplicates


def _day(text):
    return dt.date.fromisoformat(text) if text else None


def _people(spark, *rows):
    """rows: (id, name, joined, left[, club[, gender]]) -> the groups of ids found, and all result rows."""
    fields = ("member_id", "full_name", "signup_date", "churn_date", "home_location", "gender")
    full = [(i, n, _day(a), _day(b), *rest, *("Harbour", "Female")[len(rest):]) for i, n, a, b, *rest in rows]
    got = member_duplicates(members(spark, [dict(zip(fields, r)) for r in full])).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.person_id, set()).add(r.member_id)
    assert all(r.ids == len(groups[r.person_id]) for r in got)
    return groups, got


def test_one_letter_apart_on_the_same_day(spark):
    day = "2024-03-01"
    groups, _ = _people(
        spark,
        ("M1", "Maria Lindqvist", day, None),
        ("M2", " LINDQVIST,  Maria", day, None),  # other order, case and signs
        ("M3", "Maria Lindqist", day, None),  # a letter missing
        ("M4", "Xaria Lindqvist", day, None),  # another first letter
        ("M5", "Maria Lindvqist", day, None),  # two letters swapped
        ("M6", "Marta Lindqist", day, None),  # two letters from M1, one from M3
        ("M7", "Maria Lindqvist", "2024-03-02", None),
        ("M8", "Maria Lindqvist", day, None, "Hillside"),
        ("M9", "Maria Lindqvist", day, None, "Harbour", "Male"),
    )
    assert groups == {"M1": {"M1", "M2", "M3", "M4", "M5", "M6"}}


def test_short_words_must_agree(spark):
    groups, _ = _people(spark, ("M1", "J Berg", "2024-03-01", None), ("M2", "A Berg", "2024-03-01", None))
    assert groups == {}


def test_a_return_is_one_person_unless_stays_overlap(spark):
    groups, rows = _people(
        spark,
        ("M1", "Ida Holm", "2022-01-10", "2022-06-30"),
        ("M2", "Ida Holm", "2023-02-01", "2023-05-01"),
        ("M3", "Ida Holm", "2024-01-01", None),
        ("N1", "Eva Dahl", "2022-01-10", "2022-06-30"),
        ("N2", "Eva Dahl", "2022-06-01", None),
        ("N3", "Eva Dahl", "2021-01-01", "2021-02-01"),
    )
    assert groups == {"M1": {"M1", "M2", "M3"}}
    assert {(r.person_joined, r.person_left) for r in rows} == {(_day("2022-01-10"), None)}


def test_the_last_day_counts_once_every_stay_is_over(spark):
    _, rows = _people(spark, ("M1", "Ida Holm", "2022-01-10", "2022-06-30"), ("M2", "Ida Holm", "2023-02-01", "2023-05-01"))
    assert [r.person_left for r in rows] == [_day("2023-05-01")] * 2


def test_rows_without_a_name_or_day_link_nobody(spark):
    groups, _ = _people(
        spark,
        ("M1", None, "2024-03-01", None),
        ("M2", "", "2024-03-01", None),
        ("M3", "--", "2024-03-01", None),
        ("M4", "Ida Holm", None, None),
        ("M5", "Ida Holm", None, None),
        ("M6", "x" * 5000, "2024-03-01", None),
        ("", "Ida Holm", "2024-03-01", None),
    )
    assert groups == {}
    assert _people(spark)[0] == {}
