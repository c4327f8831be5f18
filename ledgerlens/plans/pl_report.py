"""P&L report build: the monthly, regional, OpEx and yearly roll-ups as one JSON document.

Each roll-up is an aggregate bounded by the calendar and the category list
(months x categories, regions, subcategories, years), so folding each into
one JSON array is safe; the postings themselves never leave the executors.
The five arrays are unioned as (section, json) rows and combined into one
document by a final aggregate over those five rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import pnl
from ledgerlens.session import materialize


def pl_report_sections(actuals, budget, accounts, branches, year: int = 2024, years=(2022, 2023, 2024)) -> dict[str, DataFrame]:
    """The report's roll-ups by section name.

    The postings are cleaned and summed into the P&L cube once; the cube is
    written to the shared checkpoint folder and every actuals roll-up reads it.
    """
    cube = materialize(pnl.pl_cube(actuals, accounts), "pl_cube")
    return {
        "monthly": pnl.monthly_pl_pivot(actuals, budget, accounts, cube=cube),
        "regional": pnl.regional_pl_pivot(actuals, accounts, branches, year, cube=cube),
        "opex_breakdown": pnl.opex_by_subcategory(actuals, accounts, year, cube=cube),
        "year_summary": pnl.year_summary(actuals, accounts, years, cube=cube),
        f"budget_{year}": pnl.budget_year_summary(budget, accounts, year),
    }


def _section_json(name: str, df: DataFrame) -> DataFrame:
    first = df.columns[0]
    rows = F.array_sort(F.collect_list(F.struct(*df.columns)))
    if name.startswith("opex"):
        # Largest cost first: the most negative amount leads.
        rows = F.array_sort(F.collect_list(F.struct(F.col("amount"), F.col(first))))
        rows = F.transform(rows, lambda r: F.struct(r[first].alias(first), r["amount"].alias("amount")))
    return df.agg(F.to_json(rows).alias("body")).select(F.lit(name).alias("section"), "body")


def pl_report_document(sections: dict[str, DataFrame]) -> DataFrame:
    """One row holding the JSON document ``{"section": [rows...], ...}``."""
    parts = [_section_json(n, df) for n, df in sections.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    entries = F.array_sort(F.collect_list(F.concat(F.lit('"'), F.col("section"), F.lit('":'), F.col("body"))))
    return rows.agg(F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")).alias("document"))


def publish_pl_report(sections: dict[str, DataFrame], out_path: str) -> DataFrame:
    """Write the document as one JSON text file under ``out_path`` and return it read back."""
    doc = pl_report_document(sections)
    doc.coalesce(1).write.mode("overwrite").text(out_path)
    spark = doc.sparkSession
    return spark.read.text(out_path).select(F.col("value").alias("document"))


def pl_report_build_job(spark, root):
    from ledgerlens.plans.loads import run_folder
    from ledgerlens.sources.tables import load_table

    t = {n: load_table(spark, root, n) for n in ("pl_actuals", "pl_budget", "pl_accounts", "pl_branches")}
    sections = pl_report_sections(t["pl_actuals"], t["pl_budget"], t["pl_accounts"], t["pl_branches"])
    return publish_pl_report(sections, run_folder(spark, "pl_report"))
