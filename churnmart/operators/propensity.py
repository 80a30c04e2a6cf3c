"""Churn propensity: a logistic regression trained on monthly snapshots with Spark ML.

Each (customer, snapshot date) becomes one example: the customer's plan,
charges, tenure and demographics on that date, labelled 1 when their next
snapshot is flagged as churned. Training, evaluation and scoring are Spark
ML stages, so they scale with the cluster; the per-customer window that
finds the next snapshot runs over one row per snapshot date per customer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnmart.functions import exact_pct, strip_ws
from churnmart.operators.dedup import left_lookup
from churnmart.operators.history import per_customer_date
from churnmart.operators.keys import assign_keys, tag_positions
from churnmart.session import checkpoint_dir, scratch_path

NUMERIC = ["tenure_months", "monthly_charges", "total_charges"]
PLAN = ["contract", "internet_service", "payment_method", "paperless_billing", "tech_support", "online_security"]
PROFILE = ["senior_citizen", "partner", "dependents"]
CATEGORICAL = PLAN + PROFILE


def daily_features(rows: DataFrame) -> DataFrame:
    """One row per (customer, snapshot date) with its features and whether it is flagged."""
    daily = per_customer_date(rows.withColumns({c: F.lower(strip_ws(c)) for c in PLAN}), NUMERIC + PLAN)
    return daily.select(
        "customer_id",
        "snapshot_date",
        F.col("_any_flag").alias("churn_flag"),
        *[F.col("_first." + c).cast("double").alias(c) for c in NUMERIC],
        *[F.col("_first." + c).alias(c) for c in PLAN],
    )


def with_profile(examples: DataFrame, members: DataFrame | None) -> DataFrame:
    """Add the members' demographic features; absent ones are a category of their own."""
    if members is not None:
        profile = members.select("customer_id", *[F.col(c).cast("string").alias(c) for c in PROFILE])
        examples = left_lookup(examples, profile, "customer_id")
    else:
        examples = examples.withColumns({c: F.lit(None).cast("string") for c in PROFILE})
    return examples.fillna("missing", CATEGORICAL)


def snapshot_examples(rows: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One example per (customer, snapshot date) with features, the current flag and the next-month label.

    ``label`` is NULL unless the customer's next snapshot is in the following month.
    """
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    following = F.months_between(F.trunc(F.lead("snapshot_date").over(w), "month"), F.trunc("snapshot_date", "month")) == 1
    label = F.when(following, F.lead("churn_flag").over(w).cast("double"))
    return with_profile(daily_features(rows).withColumn("label", label), members)


def horizon_examples(rows: DataFrame, members: DataFrame | None, months: int) -> DataFrame:
    """Snapshots of customers not flagged so far, labelled 1 if a flag follows within ``months``."""
    first_flag = F.min(F.when(F.col("churn_flag") == 1, F.col("snapshot_date"))).over(Window.partitionBy("customer_id"))
    flagged = daily_features(rows).withColumn("_flagged", first_flag)
    active = flagged.where(F.col("_flagged").isNull() | (F.col("_flagged") > F.col("snapshot_date")))
    soon = F.col("_flagged") <= F.last_day(F.add_months("snapshot_date", months))
    return with_profile(active.withColumn("label", F.coalesce(soon, F.lit(False)).cast("double")).drop("_flagged"), members)


def backtest(rows: DataFrame, members: DataFrame | None, as_of: dt.date, months: int = 6, groups: int = 10) -> DataFrame:
    """Score the customers of a past snapshot and count who churned in the ``months`` after it, by risk group.

    Only rows up to ``as_of`` reach the model; it learns from snapshots whose
    ``months`` had passed by then. Scores are ranked by a distributed sort, and the
    ranks are cut into groups whose sizes differ by at most one, larger ones first.
    """
    day = F.lit(as_of).cast("date")
    checkpoint_dir(rows.sparkSession)
    examples = horizon_examples(rows.where(F.col("snapshot_date") <= day), members, months).checkpoint()
    model = fit(examples.where(F.last_day(F.add_months("snapshot_date", months)) <= day))
    now = model.transform(examples.where(F.col("snapshot_date") == day)).select(
        "customer_id", vector_to_array("probability")[1].alias("_risk")
    )
    after = (F.col("snapshot_date") > day) & (F.col("snapshot_date") <= F.last_day(F.add_months(day, months)))
    churned = rows.where(after & (F.col("churn_flag") == 1)).select("customer_id", F.lit(1).alias("_churned")).distinct()
    order = [F.desc("_risk"), F.col("customer_id")]
    ranged = now.join(churned, "customer_id", "left").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = tag_positions(ranged).checkpoint()
    total = placed.count()
    size, larger = divmod(total, groups)
    rank = F.col("_rank") - 1
    in_larger = F.floor(rank / (size + 1))
    group = F.when(rank < larger * (size + 1), in_larger).otherwise(larger + F.floor((rank - larger * (size + 1)) / max(size, 1)))
    counts = assign_keys(placed, "_rank", 0).groupBy((group + 1).cast("int").alias("risk_decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("_churned").alias("churned_customers")
    )
    return counts.withColumn("churn_rate_pct", exact_pct(F.col("churned_customers"), F.col("customers")))


def pipeline(reg: float = 0.01, iterations: int = 50) -> Pipeline:
    indexed = [c + "_idx" for c in CATEGORICAL]
    encoded = [c + "_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC + encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations, standardization=True),
        ]
    )


def fit(examples: DataFrame) -> PipelineModel:
    """The fitted pipeline, with its regression read back from storage.

    A regression fresh from training holds a summary and through it the session,
    which Spark cannot send to the tasks once any row count was observed in it.
    """
    *prepared, regression = pipeline().fit(examples).stages
    path = scratch_path(examples.sparkSession, "propensity")
    regression.save(path)
    return PipelineModel([*prepared, LogisticRegressionModel.load(path)])


@dataclass
class PropensityModel:
    model: PipelineModel
    holdout_auc: float | None


def train(examples: DataFrame, holdout_months: int = 6) -> PropensityModel:
    """Fit on still-active snapshots with a known next month; the last ``holdout_months`` are held out."""
    labelled = examples.where(F.col("label").isNotNull() & (F.col("churn_flag") == 0))
    last = labelled.agg(F.max("snapshot_date")).first()[0]
    cutoff = F.add_months(F.lit(last), -holdout_months)
    fitted = fit(labelled.where(F.col("snapshot_date") <= cutoff))
    held = fitted.transform(labelled.where(F.col("snapshot_date") > cutoff))
    return PropensityModel(fitted, binned_auc(held))


def binned_auc(scored: DataFrame, bins: int = 10_000) -> float | None:
    """Area under the ROC curve from a histogram of scores by label.

    Scores are counted per bin (at most ``bins`` + 1 small rows reach the
    driver); pairs within one bin count as ties.
    """
    p = vector_to_array("probability")[1]
    hist = (
        scored.select(F.floor(p * bins).cast("int").alias("b"), F.col("label"))
        .groupBy("b")
        .agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"), F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg"))
        .collect()
    )
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if not total_pos or not total_neg:
        return None
    wins, negatives_below = 0.0, 0
    for r in sorted(hist, key=lambda r: r.b):
        wins += r.pos * (negatives_below + 0.5 * r.neg)
        negatives_below += r.neg
    return wins / (total_pos * total_neg)


def score_current(model: PipelineModel, examples: DataFrame, as_of=None) -> DataFrame:
    """Churn probability for current customers: present in the latest snapshot and not flagged there.

    ``as_of`` defaults to the latest snapshot date of the examples.
    """
    if as_of is None:
        as_of = examples.agg(F.max("snapshot_date")).first()[0]
    latest = examples.where((F.col("snapshot_date") == F.lit(as_of)) & (F.col("churn_flag") == 0))
    scored = model.transform(latest)
    return scored.select(
        "customer_id",
        "snapshot_date",
        vector_to_array("probability")[1].alias("churn_probability"),
    )
