"""The membership report build: ten results equal to the reports on their own, replaced as a whole."""

import datetime as dt
import json

from ledgerlens.plans import membership_report
from ledgerlens.sources.parted_table import part_folder
from ledgerlens.sources.tables import load_table


def published(spark, out, name):
    folder = part_folder(spark, f"{out}/results", name)
    return [json.loads(r.value) for r in spark.read.text(folder).collect()] if folder else []


def test_published_results_equal_the_reports(spark, odd_dir, tmp_path):
    sheet, out = load_table(spark, odd_dir, "member_sheet"), str(tmp_path / "report")
    first = membership_report.build_membership_report(sheet, out)
    assert membership_report.build_membership_report(sheet, out) == first and len(first) == 10
    stamps = set()
    for name, report in membership_report.RESULTS.items():
        wanted, found = report(sheet), published(spark, out, name)
        stamps |= {r.pop("refreshed_at") for r in found}
        assert first[name] == len(found) == wanted.count()
        key = lambda r: json.dumps(r, sort_keys=True)
        rows = [json.loads(r) for r in wanted.toJSON().collect()]
        assert sorted(({k: v for k, v in r.items() if v is not None} for r in found), key=key) == sorted(rows, key=key)
        assert all(list(r) == wanted.columns for r in found)  # null fields stay
    assert len(stamps) == 1 and dt.datetime.fromisoformat(stamps.pop()).tzinfo


def test_empty_results_are_counted_and_replace_older_ones(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "x")], "a long, b string")
    assert membership_report.publish_together({"one": rows, "two": rows}, str(tmp_path / "results")) == {"one": 2, "two": 2}
    assert membership_report.publish_together({"one": rows.limit(1), "two": rows.limit(0)}, str(tmp_path / "results")) == {"one": 1, "two": 0}
    assert published(spark, tmp_path, "two") == [] and len(published(spark, tmp_path, "one")) == 1
