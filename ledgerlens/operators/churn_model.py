"""Learn from the member sheet who tends to cancel, and score every member.

Members are dealt into folds by their id.  Each fold is scored by a logistic
regression fitted on the others, so nobody is judged by a model that has seen
how their own membership went.  Only what is known before a member leaves is
used; dates, reasons, tenure, revenue and days since the last visit, which
leaving itself shapes, are not.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.membership import AS_OF, members
from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

FOLDS = 5
RIDGE = 0.003
LABELS = ("age_group", "gender", "membership_plan", "service_type", "referral_source", "has_personal_trainer")
NUMBERS = ("monthly_fee", "avg_monthly_visits", "satisfaction_score", "nps_score", "payment_failures")


def member_features(sheet: DataFrame) -> DataFrame:
    """One row per member id: churned, fold and the inputs of the model; a missing value gets its own indicator.

    Of a member's rows, each input takes its greatest value on its own, so
    inputs do not depend on columns that are left out.
    """
    rows = members(sheet).withColumn("member_id", F.trim("member_id"))
    one = rows.groupBy("member_id").agg(F.max("churned").alias("churned"), *(F.max(c).alias(c) for c in (*LABELS, *NUMBERS, "signup_date")))
    months = F.greatest(F.datediff(F.lit(AS_OF), "signup_date") / 30.4, F.lit(0.0))
    age = {"months_since_signup": months, "log_months": F.log1p(months)} | {f"months_over_{k}": F.greatest(months - k, F.lit(0.0)) for k in (3, 6, 12)}
    return one.select(
        "member_id",
        "churned",
        F.pmod(F.xxhash64("member_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in LABELS),
        *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS),
        *(F.col(c).isNull().cast("double").alias(f"no_{c}") for c in NUMBERS),
        *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in age.items()),
    )


def member_churn_model(sheet: DataFrame) -> DataFrame:
    """(member_id, churned, churn_probability) of every member, each scored by a model that has not seen them.

    Where the other folds hold no churned or no active member, there is nothing
    to tell them apart by, and the probability is their smoothed churned share.
    """
    features = member_features(sheet)
    numbers = [c for c, kind in features.dtypes if kind == "double"]
    codes, flags = [f"{c}_code" for c in LABELS], [f"{c}_flags" for c in LABELS]
    prepare = Pipeline(stages=[
        StringIndexer(inputCols=list(LABELS), outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags),
        VectorAssembler(inputCols=[*numbers, *flags], outputCol="features"),
    ])
    features = materialize(features, "member-features")
    counts = {(r["fold"], r["churned"]): r["count"] for r in features.groupBy("fold", "churned").count().collect()}  # two rows a fold
    if not counts:
        return features.select("member_id", "churned", F.lit(None).cast("double").alias("churn_probability"))
    ready = prepare.fit(features).transform(features).select("member_id", "churned", "fold", F.col("churned").cast("double").alias("label"), "features")

    def scored(fold: int) -> DataFrame:
        own, others = ready.where(F.col("fold") == fold), ready.where(F.col("fold") != fold)
        stayed, left = (sum(n for (k, churned), n in counts.items() if k != fold and churned == is_left) for is_left in (False, True))
        if stayed and left:
            own = LogisticRegression(regParam=RIDGE, maxIter=100, tol=1e-9).fit(others).transform(own)
            probability = vector_to_array("probability")[1]
        else:
            probability = F.lit((left + 1) / (stayed + left + 2))
        return own.select("member_id", "churned", probability.alias("churn_probability"))

    folds = sorted({fold for fold, _ in counts})
    with ThreadPoolExecutor(len(folds)) as pool:  # the fits are independent jobs
        return reduce(DataFrame.unionByName, pool.map(scored, folds))


def member_churn_model_job(spark, root):
    return member_churn_model(load_table(spark, root, "member_sheet"))
