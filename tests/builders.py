"""Small typed input tables built row by row for hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.sources.schemas import (
    GL_ACCOUNTS,
    GL_ENTRIES,
    MEMBER_SHEET,
    PL_ACCOUNTS,
    PL_ACTUALS,
    PL_BRANCHES,
    PL_BUDGET,
    SAAS_SNAPSHOTS,
    SAAS_SUBSCRIPTIONS,
)

LOADED = dt.datetime(2024, 1, 1, 12, 0, 0)

# Account chart for tests: one account per category, plus a second OpEx subcategory.
ACCOUNTS = [
    (1, "R-1", "Interest", "Revenue", "Net Interest Income", 1),
    (2, "R-2", "Fees", "Revenue", "Fee Income", 1),
    (13, "P-1", "Impairment", "Provision", "Credit Losses", -1),
    (16, "E-1", "Salaries", "OpEx", "Personnel", -1),
    (19, "E-2", "Ledger platform", "OpEx", "Technology", -1),
    (38, "D-1", "Depreciation", "D&A", "D&A", -1),
    (40, "T-1", "Income tax", "Tax", "Tax", -1),
]
BRANCHES = [
    ("B1", "One", "North", "Town", "Urban", 2000),
    ("B2", "Two", "South", None, "Rural", None),
]


def accounts(spark):
    return spark.createDataFrame(ACCOUNTS, PL_ACCOUNTS)


def branches(spark):
    return spark.createDataFrame(BRANCHES, PL_BRANCHES)


def actuals(spark, rows):
    """rows: (date, branch, account, amount[, source_file[, loaded_at]])."""
    full = []
    for r in rows:
        d, b, a, amt = r[:4]
        src = r[4] if len(r) > 4 else "actual.csv"
        ts = r[5] if len(r) > 5 else LOADED
        full.append((d, b, a, None if amt is None else Decimal(str(amt)), src, ts))
    return spark.createDataFrame(full, PL_ACTUALS)


def budget(spark, rows):
    """rows: (year, month, branch, account, amount)."""
    return spark.createDataFrame(
        [(f"{y:04d}-{m:02d}", y, m, b, a, Decimal(str(v))) for y, m, b, a, v in rows], PL_BUDGET
    )


def members(spark, rows):
    """rows: dicts of member sheet columns; missing columns are NULL."""
    names = MEMBER_SHEET.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MEMBER_SHEET)


def subscriptions(spark, rows):
    names = SAAS_SUBSCRIPTIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SAAS_SUBSCRIPTIONS)


def snapshots(spark, rows):
    names = SAAS_SNAPSHOTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SAAS_SNAPSHOTS)


def gl_accounts(spark, rows):
    return spark.createDataFrame(rows, GL_ACCOUNTS)


def gl_entries(spark, rows):
    """rows: (gl_key, account_key, amount, scenario, fiscal_period)."""
    return spark.createDataFrame(
        [(k, a, 1, None, 20240101, p, f"J{k}", None, Decimal(str(v)), s) for k, a, v, s, p in rows], GL_ENTRIES
    )
