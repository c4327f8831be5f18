"""The membership report: ten results from one conformed member table, published together.

The raw sheet is conformed and written once.  The ten results are then written
as JSON records by a single job and committed as a whole, so a reader sees
either all results of one refresh or all of the one before.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import membership
from ledgerlens.plans.loads import job_folder
from ledgerlens.sources.parted_table import PART, replace_parts
from ledgerlens.sources.tables import load_table

RESULTS = {
    "member_churn_kpis": membership.member_churn_kpis,
    "member_churn_trend": membership.member_churn_trend,
    "churn_by_plan": membership.churn_by_plan,
    "churn_by_location": membership.churn_by_location,
    "member_churn_reasons": membership.member_churn_reasons,
    "churn_by_visit_band": membership.churn_by_visit_band,
    "member_watchlist": membership.member_watchlist,
    "churn_revenue_impact": membership.churn_revenue_impact,
    "milestone_retention": membership.milestone_retention,
    "churn_by_demographic": membership.churn_by_demographic,
}


def publish_together(results: dict[str, DataFrame], path: str, refreshed_at: dt.datetime | None = None) -> dict[str, int]:
    """Publish all results under ``path`` as JSON records with one refresh time; returns the records written for each.

    Records keep their null fields.  They replace those published before, all
    at once: :func:`ledgerlens.sources.parted_table.part_folder` names the
    folder that holds a result's records.  They are counted while written.
    """
    stamp = (refreshed_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(name: str) -> DataFrame:
        fields = F.struct("*", F.lit(stamp).alias("refreshed_at"))
        return results[name].select(F.to_json(fields, {"ignoreNullFields": "false"}).alias("value"), F.lit(name).alias(PART))

    written = Observation()
    rows = reduce(DataFrame.unionAll, map(records, results))
    rows = rows.observe(written, *(F.count(F.when(F.col(PART) == name, 1)).alias(name) for name in results))
    replace_parts(rows, path, list(results), note=stamp, file_format="text")
    return {name: written.get[name] for name in results}


def build_membership_report(sheet: DataFrame, out_dir: str) -> dict[str, int]:
    """Conform the member sheet into ``out_dir``/members and publish the ten results under ``out_dir``/results."""
    spark, table = sheet.sparkSession, os.path.join(out_dir, "members")
    conformed = membership.conform_members(sheet)
    conformed.write.mode("overwrite").parquet(table)
    members = spark.read.schema(conformed.schema).parquet(table)
    return publish_together({name: result(members) for name, result in RESULTS.items()}, os.path.join(out_dir, "results"))


def membership_report_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the membership report; one row per result with its number of records."""
    counts = build_membership_report(load_table(spark, root, "member_sheet"), job_folder(spark, "membership_report", root))
    return spark.createDataFrame(list(counts.items()), "result string, record_count long")
