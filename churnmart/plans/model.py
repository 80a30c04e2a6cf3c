"""Churn propensity scores for current customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.operators import propensity
from churnmart.operators.dimensions import customer_attributes, first_demographics
from churnmart.plans.common import extract_rows
from churnmart.plans.lifecycle import named
from churnmart.session import checkpoint_dir
from churnmart.sources.tables import SOURCES, read_table


BACKTEST_DATE = dt.date(2024, 6, 30)


def _profiles(demographics: DataFrame) -> DataFrame:
    firsts = first_demographics(demographics)
    return firsts.select("customer_id", *customer_attributes(firsts))


def churn_propensity_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Each current customer's probability of churning next month, with the model's held-out AUC.

    Trained on all snapshots except the last six months, which measure the
    model (``holdout_auc``); scores are for each customer's latest snapshot.
    """
    rows = extract_rows(spark, root)
    members = _profiles(read_table(spark, root, SOURCES["demographics"]))
    checkpoint_dir(spark)
    examples = propensity.snapshot_examples(rows, members).checkpoint()
    fitted = propensity.train(examples)
    scores = propensity.score_current(fitted.model, examples)
    return scores.withColumn("holdout_auc", F.lit(fitted.holdout_auc).cast("double"))


def churn_risk_backtest_report(spark: SparkSession, root: str) -> DataFrame:
    """How well risk scores of mid-2024 foretold who churned in the second half of that year, by decile.

    Customers are compared by their id without edge white space, in lower case.
    """
    members = _profiles(named(read_table(spark, root, SOURCES["demographics"])))
    return propensity.backtest(named(extract_rows(spark, root)), members, BACKTEST_DATE)
