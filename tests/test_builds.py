"""Report builds publish the same figures as the individual reports."""

from __future__ import annotations

import json
import os

from frames import assert_same_rows, data_root
from ledgerlens.operators import pnl, subscriptions
from ledgerlens.plans import pl_report
from ledgerlens.sources.tables import load_table


def test_pl_report_sections_equal_the_direct_roll_ups(spark):
    root = os.path.join(data_root(), "odd")
    t = {n: load_table(spark, root, n) for n in ("pl_actuals", "pl_budget", "pl_accounts", "pl_branches")}
    doc = pl_report.pl_report_build_job(spark, root).collect()
    assert len(doc) == 1
    sections = json.loads(doc[0].document)
    direct = {
        "monthly": pnl.monthly_pl_pivot(t["pl_actuals"], t["pl_budget"], t["pl_accounts"]),
        "regional": pnl.regional_pl_pivot(t["pl_actuals"], t["pl_accounts"], t["pl_branches"]),
        "opex_breakdown": pnl.opex_by_subcategory(t["pl_actuals"], t["pl_accounts"]),
        "year_summary": pnl.year_summary(t["pl_actuals"], t["pl_accounts"]),
        "budget_2024": pnl.budget_year_summary(t["pl_budget"], t["pl_accounts"]),
    }
    import pandas as pd

    for name, df in direct.items():
        expected = df.toPandas()
        got = pd.DataFrame(sections[name])[list(expected.columns)]
        assert_same_rows(got, expected)
    amounts = [r["amount"] for r in sections["opex_breakdown"]]
    assert amounts == sorted(amounts)
