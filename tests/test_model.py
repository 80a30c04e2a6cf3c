"""The propensity model beats chance on held-out months and scores current customers only."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from churnmart.operators import propensity
from churnmart.plans.model import churn_propensity_model_report, churn_risk_backtest_report
from tests.conftest import data_root


def test_model_holdout_auc_and_scores(spark):
    root = os.path.join(data_root(), "sf0.01")
    scores = churn_propensity_model_report(spark, root)
    rows = scores.collect()
    assert rows, "no current customers scored"
    assert rows[0].holdout_auc > 0.6
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert len({r.customer_id for r in rows}) == len(rows)
    assert scores.agg(F.countDistinct("snapshot_date")).first()[0] == 1


def test_backtest_finds_later_churners(spark):
    rows = sorted(churn_risk_backtest_report(spark, os.path.join(data_root(), "sf0.1")).collect())
    assert [r.risk_decile for r in rows] == list(range(1, 11))
    sizes = [r.customers for r in rows]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    churned = [r.churned_customers for r in rows]
    assert sum(churned[:5]) >= 0.65 * sum(churned)


def observe_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}


def plan_months(spark, months):
    """Made-up snapshots: every third customer churns in the last month."""
    return spark.sql(
        f"""SELECT 'C' || c AS customer_id, last_day(make_date(2024, m, 1)) AS snapshot_date, int(m = {months} AND c % 3 = 0) AS churn_flag,
        int(m) AS tenure_months, cast(20 + c % 3 AS decimal(10,2)) AS monthly_charges, cast(m AS decimal(12,2)) AS total_charges,
        'Monthly' AS contract, 'DSL' AS internet_service, 'Check' AS payment_method, 'Yes' AS paperless_billing,
        'No' AS tech_support, 'No' AS online_security, 'f' AS source_file, int(c) AS sheet_row
        FROM range(30) t(c), range(1, {months} + 1) u(m)"""
    )


def test_model_scores_in_a_session_that_observed_rows(spark):
    observe_rows(spark)
    examples = propensity.snapshot_examples(plan_months(spark, 8)).coalesce(2).cache()
    trained = propensity.train(examples, holdout_months=1)
    scores = propensity.score_current(trained.model, examples).repartition(2).collect()
    assert len(scores) == 20 and all(0 <= r.churn_probability <= 1 for r in scores)


def test_backtest_runs_in_a_session_that_observed_rows(spark):
    observe_rows(spark)
    groups = propensity.backtest(plan_months(spark, 8).coalesce(2).cache(), None, dt.date(2024, 7, 31), months=1, groups=3)
    rows = groups.collect()
    assert sum(r.customers for r in rows) == 30 and sum(r.churned_customers for r in rows) == 10
