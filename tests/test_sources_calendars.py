"""File reads, conforming and calendar tables."""

from __future__ import annotations

import datetime as dt
import pytest

from ledgerlens.functions import calendar
from ledgerlens.sources import ingest
from ledgerlens.sources.schemas import PL_BUDGET
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

ACTUAL_FILE = StructType(
    [
        StructField("date", DateType()),
        StructField("branch_id", StringType()),
        StructField("account_id", IntegerType()),
        StructField("amount", DecimalType(14, 2)),
    ]
)


def test_csv_folder_reads_only_prefixed_files(spark, tmp_path):
    folder = tmp_path / "drop"
    (folder / "2024").mkdir(parents=True)
    (folder / "actual_2023.csv").write_text("date,branch_id,account_id,amount\n2023-01-02,B1,1,10.50\n")
    (folder / "2024" / "actual_2024.csv").write_text("date,branch_id,account_id,amount\n2024-01-02,B1,1,-3.25\n")
    (folder / "budget_monthly.csv").write_text("period,year,month,branch_id,account_id,budget_amount\n")
    df = ingest.read_csv_folder(spark, str(folder), "actual_", ACTUAL_FILE)
    assert sorted((r.date.year, float(r.amount)) for r in df.collect()) == [(2023, 10.5), (2024, -3.25)]


def test_typed_csv_fails_on_a_malformed_row(spark, tmp_path):
    path = tmp_path / "budget.csv"
    path.write_text("period,year,month,branch_id,account_id,budget_amount\n2024-01,2024,1,B1,1,10.00\n2024-02,2024,two,B1,1,5\n")
    with pytest.raises(Exception):
        ingest.read_typed_csv(spark, str(path), PL_BUDGET).collect()


def test_conform_table_types_renames_and_drops_blank_keys(spark):
    raw = spark.createDataFrame(
        [("M1", "3", "2024-01-05"), ("  ", "4", "2024-01-06"), (None, "5", "2024-01-07")], "id string, n string, d string"
    )
    out = ingest.conform_table(raw, {"id": "string", "n": "int", "d": "date"}, {"id": "member_id"}, key="id").collect()
    assert [(r.member_id, r.n, r.d) for r in out] == [("M1", 3, dt.date(2024, 1, 5))]


def test_fiscal_year_starts_in_april(spark):
    rows = {r.full_date: r for r in calendar.fiscal_calendar(spark, dt.date(2024, 3, 31), dt.date(2024, 4, 1)).collect()}
    assert rows[dt.date(2024, 3, 31)].fiscal_period == "FY2024-Q4" and rows[dt.date(2024, 3, 31)].is_weekend
    assert rows[dt.date(2024, 4, 1)].fiscal_period == "FY2025-Q1" and rows[dt.date(2024, 4, 1)].date_key == 20240401


def test_member_weeks_start_on_sunday(spark):
    rows = {r.full_date: r.week_num for r in calendar.member_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 8)).collect()}
    assert rows[dt.date(2024, 1, 6)] == 1 and rows[dt.date(2024, 1, 7)] == 2


def test_finance_calendar_month_end_and_labels(spark):
    rows = {r.date_key: r for r in calendar.finance_calendar(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1), 2024).collect()}
    feb29 = rows[dt.date(2024, 2, 29)]
    assert feb29.is_month_end and feb29.month_short == "Feb" and feb29.fiscal_quarter == "FY2024 Q1"
    assert feb29.day_short == "Thu" and not feb29.is_weekend and feb29.is_current_year
    assert len(rows) == 3


def test_spine_has_one_row_per_day(spark):
    assert calendar.day_spine(spark, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).count() == 366


def test_posting_files_become_the_postings_table(spark, tmp_path):
    from ledgerlens.operators import pnl
    import builders as b

    drop = tmp_path / "drop"
    drop.mkdir()
    (drop / "actual_2024.csv").write_text("date,branch_id,account_id,amount\n2024-01-02,B1,1,10.50\n2024-01-02,B1,1,10.50\n2024-01-03,,1,4.00\n")
    (drop / "actual_2024_adjustments.csv").write_text("date,branch_id,account_id,amount\n2023-12-30,B1,16,-2.00\n")
    postings = ingest.read_posting_files(spark, str(drop))
    assert sorted(r.source_file for r in postings.collect()) == [
        "actual_2024.csv", "actual_2024.csv", "actual_2024.csv", "actual_2024_adjustments.csv"]
    clean = pnl.clean_actuals(postings, b.accounts(spark)).collect()
    assert sorted(float(r.amount) for r in clean) == [-2.0, 10.5]


def test_member_sheet_export_is_renamed_and_typed(spark, tmp_path):
    header = ",".join(ingest.MEMBER_SHEET_HEADERS)
    # Two made-up members; the second has a blank id and is dropped.
    row1 = "M1,Ann Lee,25-34,F,VIC,Riverside,Plus,Gym,Yes,Yoga,Friend,2024-01-05,,No,,59.99,179.97,3,8,2,4,9,0"
    row2 = " ,Bo,25-34,M,VIC,Riverside,Plus,Gym,No,Yoga,Friend,2024-01-05,,No,,59.99,179.97,3,8,2,4,9,0"
    path = tmp_path / "members.csv"
    path.write_text("\n".join([header, row1, row2]) + "\n")
    rows = ingest.read_member_sheet(spark, str(path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.member_id == "M1" and r.signup_date == dt.date(2024, 1, 5) and r.monthly_fee == 59.99 and r.nps_score == 9
