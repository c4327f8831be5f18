"""Monthly totals kept up to date: any split and order of deliveries gives the totals of a full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.pnl import clean_actuals
from ledgerlens.sources.parted_table import last_commit
from ledgerlens.sources.tables import load_table
from ledgerlens.streaming import rollup


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_table(spark, sf0001, "pl_actuals"), load_table(spark, sf0001, "pl_accounts")


def deliver(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_deliveries_in_any_order_equal_a_rebuild(spark, tables, tmp_path):
    postings, accounts = tables
    source, target = str(tmp_path / "landing"), str(tmp_path / "rollup")
    late = postings.where("txn_date < '2022-03-01'").where(F.col("source_file").contains("adjust"))
    refresh = lambda: rollup.refresh_totals(spark, source, accounts, target).awaitTermination()
    deliver(postings.where("txn_date >= '2022-03-01'"), source)
    refresh()
    before = {f: os.listdir(f"{target}/totals/data/{f}") for f in os.listdir(f"{target}/totals/data")}
    deliver(postings.where("txn_date < '2022-03-01'").exceptAll(late), source)
    deliver(late.unionByName(postings.where("txn_date < '2022-02-01'")), source)  # some of them again
    refresh()
    assert rows_of(rollup.read_totals(spark, target)) == rows_of(rollup.monthly_totals(clean_actuals(postings, accounts)))
    new = {p for f in os.listdir(f"{target}/totals/data") if f not in before for p in os.listdir(f"{target}/totals/data/{f}") if p.startswith("_part")}
    assert new == {"_part=2022-01", "_part=2022-02"}  # other months stay untouched


def test_a_replayed_batch_is_added_once(spark, tables, tmp_path):
    postings, accounts = tables
    target = str(tmp_path / "rollup")
    wanted = rows_of(rollup.monthly_totals(clean_actuals(postings, accounts)))
    for _ in range(2):  # the second time as after a stop before the stream noted the batch
        rollup.load_batch(postings, 0, accounts, f"{target}/postings")
        rollup.add_batch(spark, target, 0)
    assert rows_of(rollup.read_totals(spark, target)) == wanted and last_commit(spark, f"{target}/totals") == 1


def test_waiting_files_rewrite_a_month_once(spark, tables, tmp_path):
    postings, accounts = tables
    source, target = str(tmp_path / "landing"), str(tmp_path / "rollup")
    days = postings.where("txn_date < '2022-02-01'")
    for part in range(3):
        deliver(days.where(F.dayofmonth("txn_date") % 3 == part), source)
    rollup.refresh_totals(spark, source, accounts, target).awaitTermination()
    assert rows_of(rollup.read_totals(spark, target)) == rows_of(rollup.monthly_totals(clean_actuals(days, accounts)))
    assert last_commit(spark, f"{target}/totals") == 1
