"""Loads and sinks: quarantine, whole-load rejection, insert-or-ignore, CSV and JSON round trips, streaming restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as b
from ledgerlens.operators import pnl, quality
from ledgerlens.plans import loads
from ledgerlens.sources import ingest
from ledgerlens.sources.tables import load_table
from ledgerlens.streaming import incremental_load as inc


def fresh(prefix="ledgerlens-test-"):
    return tempfile.mkdtemp(prefix=prefix)


def dirty_postings(spark):
    return b.actuals(
        spark,
        [
            (dt.date(2023, 1, 2), "B1", 1, 100),
            (dt.date(2023, 1, 2), "B1", 1, 100),  # delivered twice
            (dt.date(2024, 1, 2), "B1", 16, -40),
            (dt.date(2024, 1, 2), None, 1, 5),  # null branch (and unknown account below it)
            (dt.date(2024, 1, 2), None, 99, 5),
            (dt.date(2024, 1, 2), "B1", 1, None),
            (dt.date(2024, 1, 2), "B1", 99, 7),
        ],
    )


def test_ingest_quarantines_each_invalid_row_once(spark):
    out = fresh()
    clean_path, rejects_path = ingest.ingest_actuals(dirty_postings(spark), b.accounts(spark), out)
    clean = ingest.read_clean_actuals(spark, clean_path)
    assert sorted((r.year, float(r.amount)) for r in clean.collect()) == [(2023, 100.0), (2024, -40.0)]
    reasons = sorted(r.reject_reason for r in spark.read.parquet(rejects_path).collect())
    assert reasons == ["null amount", "null branch", "null branch", "unknown account"]
    # A rerun overwrites: same tables, nothing appended twice.
    ingest.ingest_actuals(dirty_postings(spark), b.accounts(spark), out)
    assert ingest.read_clean_actuals(spark, clean_path).count() == 2
    assert sorted(os.listdir(clean_path))[:2] == ["year=2023", "year=2024"]


def test_budget_load_fails_whole(spark):
    good = b.budget(spark, [(2024, 1, "B1", 1, 10), (2024, 1, "B1", 1, 10)])
    out = os.path.join(fresh(), "budget")
    ingest.ingest_budget(good, b.branches(spark), b.accounts(spark), out)
    assert spark.read.parquet(out).count() == 1
    bad = b.budget(spark, [(2024, 1, "B1", 1, 10), (2024, 1, "B1", 1, 11), (2024, 2, "B7", 1, 5)])
    out2 = os.path.join(fresh(), "budget")
    with pytest.raises(ingest.LoadRejected) as err:
        ingest.ingest_budget(bad, b.branches(spark), b.accounts(spark), out2)
    assert err.value.violations == {"unknown_branch": 1, "conflicting_rows": 2}
    assert not os.path.exists(out2)


def test_csv_export_round_trip(spark):
    act = pnl.clean_actuals(dirty_postings(spark), b.accounts(spark))
    bud = b.budget(spark, [(2024, 1, "B1", 1, 10.5)])
    a_dir, b_dir = ingest.write_csv_by_year(act, bud, fresh())
    report = {r.dataset: (r.row_count, r.total_amount) for r in loads.export_report(spark, a_dir, b_dir).collect()}
    assert report == {"actual_2023": (1, Decimal("100.00")), "actual_2024": (1, Decimal("-40.00")), "budget": (1, Decimal("10.50"))}
    text = open([os.path.join(a_dir, "year=2024", f) for f in os.listdir(os.path.join(a_dir, "year=2024")) if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "date,branch_id,account_id,amount" and "2024-01-02,B1,16,-40.00" in text


def test_publish_results_stamps_every_record(spark):
    out = fresh()
    stamp = dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    summary = ingest.publish_results({"a": spark.range(3), "b": spark.range(0, 10, 5)}, out, stamp)
    assert {r.result: r.records for r in summary.collect()} == {"a": 3, "b": 2}
    recs = [json.loads(line) for f in os.listdir(os.path.join(out, "a")) if f.endswith(".json") for line in open(os.path.join(out, "a", f))]
    assert {r["refreshed_at"] for r in recs} == {"2025-01-02T03:04:05Z"}


def _landing(spark, folder, name, rows):
    b.actuals(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_incremental_load_survives_restarts(spark):
    run = fresh()
    landing, target, progress = (os.path.join(run, x) for x in ("landing", "table", "progress"))
    os.makedirs(landing)
    day1 = [(dt.date(2024, 1, 2), "B1", 1, 100), (dt.date(2024, 1, 3), "B1", 16, -20), (dt.date(2024, 1, 3), None, 1, 3)]
    _landing(spark, landing, "f1", day1)
    q = inc.incremental_load(spark, landing, b.accounts(spark), target, progress)
    q.awaitTermination()
    assert inc.read_loaded_actuals(spark, target).count() == 2
    # A later delivery repeats a loaded row and brings a late adjustment for an earlier month.
    late = dt.datetime(2024, 3, 1, 0, 0)
    day2 = [(dt.date(2024, 1, 2), "B1", 1, 100), (dt.date(2023, 12, 30), "B1", 1, 9, "actual_2023_adjustments.csv", late)]
    _landing(spark, landing, "f2", day2)
    q = inc.incremental_load(spark, landing, b.accounts(spark), target, progress)
    q.awaitTermination()
    got = inc.read_loaded_actuals(spark, target)
    assert got.count() == 3 and got.filter(F.col("year") == 2023).count() == 1
    # The loaded table equals the batch ingest of everything delivered.
    everything = b.actuals(spark, day1 + day2)
    expected = pnl.clean_actuals(everything, b.accounts(spark))
    assert sorted(map(tuple, got.drop("year").collect())) == sorted(map(tuple, expected.collect()))


def test_replayed_batch_replaces_its_own_output(spark):
    # A job stopped after writing a batch but before committing it replays the
    # same batch id with the same files; the result must not change.
    target = os.path.join(fresh(), "table")
    first = b.actuals(spark, [(dt.date(2024, 1, 2), "B1", 1, 100), (dt.date(2024, 1, 2), "B1", 99, 1)])
    second = b.actuals(spark, [(dt.date(2024, 1, 2), "B1", 1, 100), (dt.date(2024, 2, 2), "B1", 1, 7)])
    for _ in range(2):
        inc.load_batch(first, 0, b.accounts(spark), target)
    for _ in range(2):
        inc.load_batch(second, 1, b.accounts(spark), target)
    got = sorted(float(r.amount) for r in inc.read_loaded_actuals(spark, target).collect())
    assert got == [7.0, 100.0]
    rejects = spark.read.schema(inc.REJECTS_SCHEMA).parquet(os.path.join(target, inc.REJECTS)).collect()
    assert [r.reject_reason for r in rejects] == ["unknown account"]
    # A reject delivered again in a later batch (NULL branch) is not quarantined twice.
    nulls = b.actuals(spark, [(dt.date(2024, 3, 2), None, 1, 5)])
    inc.load_batch(nulls, 2, b.accounts(spark), target)
    inc.load_batch(nulls, 3, b.accounts(spark), target)
    reasons = sorted(r.reject_reason for r in spark.read.schema(inc.REJECTS_SCHEMA).parquet(os.path.join(target, inc.REJECTS)).collect())
    assert reasons == ["null branch", "unknown account"]


def test_waiting_files_are_loaded_in_one_batch(spark):
    run = fresh()
    landing, target, progress = (os.path.join(run, x) for x in ("landing", "table", "progress"))
    deliver = lambda days: [_landing(spark, landing, f"f{d}", [(dt.date(2024, 1, d), "B1", 1, d), (dt.date(2024, 1, d), None, 1, d)]) for d in days]
    load = lambda **limit: inc.incremental_load(spark, landing, b.accounts(spark), target, progress, **limit).awaitTermination()
    batches = lambda: {r.load_batch: r["count"] for r in spark.read.parquet(os.path.join(target, inc.CLEAN)).groupBy("load_batch").count().collect()}
    deliver(range(1, 5))
    load()
    assert batches() == {0: 4}
    deliver(range(5, 8))
    load(max_files_per_trigger=1_000)
    assert batches() == {0: 4, 1: 3}


def test_a_posting_with_an_empty_field_is_loaded_once(spark):
    target = os.path.join(fresh(), "table")
    rows = b.actuals(spark, [(dt.date(2024, 1, 2), "B1", 1, 5)]).withColumn("source_file", F.lit(None).cast("string"))
    for batch_id in range(2):
        inc.load_batch(rows, batch_id, b.accounts(spark), target)
    assert inc.read_loaded_actuals(spark, target).count() == 1


def test_constraint_check_counts_violations(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,)], "plan_key int")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (12, 2)], "id long, plan_key int")
    contracts = {
        "child": quality.TableContract("id", ("id", "plan_key"), {"plan_key": ("parent", "plan_key")}),
        "parent": quality.TableContract("plan_key"),
    }
    out = {(r.table_name, r.rule): r.violations for r in quality.check_constraints({"child": child, "parent": parents}, contracts).collect()}
    assert out == {
        ("child", "pk"): 1,
        ("child", "not_null:id"): 0,
        ("child", "not_null:plan_key"): 1,
        ("child", "fk:plan_key"): 1,
        ("parent", "pk"): 1,
    }


def test_defaults_fill_before_not_null_and_unique_counts_repeats(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", True), (3, None, None), (4, None, False)], "id long, code string, flag boolean")
    contract = quality.TableContract("id", ("flag",), unique=("code",), defaults={"flag": False})
    out = {r.rule: r.violations for r in quality.check_constraints({"t": df}, {"t": contract}).collect()}
    assert out == {"pk": 0, "not_null:flag": 0, "unique:code": 1}


def test_csv_export_reads_back_through_the_folder_reader(spark):
    from ledgerlens.plans.loads import ACTUAL_CSV
    from pyspark.sql.types import StructType

    act = pnl.clean_actuals(dirty_postings(spark), b.accounts(spark))
    a_dir, _ = ingest.write_csv_by_year(act, b.budget(spark, [(2024, 1, "B1", 1, 1)]), fresh())
    file_schema = StructType([f for f in ACTUAL_CSV.fields if f.name != "year"])
    back = ingest.read_csv_folder(spark, a_dir, "part-", file_schema)
    got = sorted((r.date, r.branch_id, r.account_id, r.amount) for r in back.collect())
    want = sorted((r.txn_date, r.branch_id, r.account_id, r.amount) for r in act.collect())
    assert got == want


def test_incremental_load_from_delivery_csv_files(spark):
    run = fresh()
    landing, target, progress = (os.path.join(run, x) for x in ("landing", "table", "progress"))
    os.makedirs(landing)
    with open(os.path.join(landing, "actual_2024.csv"), "w") as fh:
        fh.write("date,branch_id,account_id,amount\n2024-01-02,B1,1,10.50\n2024-01-02,B1,1,10.50\n2024-01-03,,1,4.00\n")
    q = inc.incremental_load(spark, landing, b.accounts(spark), target, progress, file_format="csv")
    q.awaitTermination()
    with open(os.path.join(landing, "actual_2024_adjustments.csv"), "w") as fh:
        fh.write("date,branch_id,account_id,amount\n2023-12-30,B1,16,-2.00\n")
    q = inc.incremental_load(spark, landing, b.accounts(spark), target, progress, file_format="csv")
    q.awaitTermination()
    got = sorted((r.source_file, float(r.amount), r.year) for r in inc.read_loaded_actuals(spark, target).collect())
    assert got == [("actual_2024.csv", 10.5, 2024), ("actual_2024_adjustments.csv", -2.0, 2023)]


def test_ingest_without_clean_rows_gives_an_empty_table(spark):
    clean_path, rejects_path = ingest.ingest_actuals(b.actuals(spark, [(dt.date(2024, 1, 2), None, 1, 5)]), b.accounts(spark), fresh())
    clean = ingest.read_clean_actuals(spark, clean_path)
    assert clean.columns == [*pnl.ACTUAL_COLUMNS, "year"] and clean.count() == 0
    assert spark.read.parquet(rejects_path).count() == 1


def test_csv_and_json_outputs_keep_spaces_and_nulls(spark):
    rows = b.actuals(spark, [(dt.date(2024, 1, 2), " B1 ", 1, 5)])
    actual_dir, _ = ingest.write_csv_by_year(rows, b.budget(spark, [(2024, 1, "B1", 1, 10)]), fresh())
    assert ingest.read_typed_csv(spark, actual_dir, loads.ACTUAL_CSV).first().branch_id == " B1 "
    out = fresh()
    ingest.publish_results({"r": spark.sql("select 1 a, cast(null as int) b")}, out).collect()
    assert '"b":null' in spark.read.text(os.path.join(out, "r")).first().value


def test_registered_loads_write_the_same_table_again(spark, sf0001):
    first = inc.pl_actuals_incremental_load_job(spark, sf0001).count()
    assert inc.pl_actuals_incremental_load_job(spark, sf0001).count() == first
    assert loads.pl_actuals_ingest_job(spark, sf0001).count() == first == loads.pl_actuals_ingest_job(spark, sf0001).count()


def test_reports_read_the_ingested_table_without_removing_repeats_again(spark, odd_dir):
    postings, budget, accounts, branches = (load_table(spark, odd_dir, f"pl_{n}") for n in ("actuals", "budget", "accounts", "branches"))
    clean_path, _ = ingest.ingest_actuals(postings, accounts, fresh())
    clean = ingest.read_clean_actuals(spark, clean_path)
    reports = (
        lambda a: pnl.annual_pl_variance(a, budget, accounts),
        lambda a: pnl.opex_breakdown(a, budget, accounts),
        lambda a: pnl.pl_waterfall(a, accounts),
        lambda a: pnl.regional_pl_variance(a, budget, accounts, branches),
    )
    for report in reports:
        assert sorted(map(str, report(clean).collect())) == sorted(map(str, report(postings).collect()))
    plan = pnl.clean_actuals(clean, accounts)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    # One year's report reads that year's folder only.
    plan = pnl.dated_in(clean, 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
