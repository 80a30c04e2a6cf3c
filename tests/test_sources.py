"""Source status, header mapping and the approximate reports, checked against exact answers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from churnmart.functions import strip_ws
from churnmart.plans import approx
from churnmart.plans.common import extract_rows
from churnmart.plans.jobs import ingest
from churnmart.sources.tables import  read_table, table_path


def damage(path, footer=False):
    """Change a byte in the middle of a file, or its last ones; damage made up for the test."""
    with open(path, "r+b") as f:
        at = os.path.getsize(path) - 4 if footer else os.path.getsize(path) // 2
        f.seek(at)
        byte = f.read(1)[0]
        f.seek(at)
        f.write(bytes([byte ^ 255]))
    folder, name = os.path.split(path)
    os.remove(os.path.join(folder, f".{name}.crc"))  # else the file system, not the reader, finds the damage


def damaged_sources(spark, tiny):
    """The core extract in four files and the fallback, and the paths of the core's files."""
    folder = tempfile.mkdtemp(prefix="damaged-")
    read_table(spark, tiny, "churn_extracts").repartition(4).write.parquet(table_path(folder, "churn_extracts"))
    read_table(spark, tiny, "churn_fallback").write.parquet(table_path(folder, "churn_fallback"))
    core = table_path(folder, "churn_extracts")
    return folder, sorted(os.path.join(core, f) for f in os.listdir(core) if f.startswith("part-"))


def test_approx_distinct_within_five_percent(spark, odd):
    exact = {
        (r.y, r.m): r.n
        for r in extract_rows(spark, odd)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.year("snapshot_date").alias("y"), F.month("snapshot_date").alias("m"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    got = {(r.year, r.month): r.approx_active_customers for r in approx.approx_distinct_customers_monthly_report(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_two_percent(spark, odd):
    rows = extract_rows(spark, odd).select(strip_ws("contract").alias("contract"), "monthly_charges").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.contract, []).append(float(r.monthly_charges))

    def exact(values, q):
        values = sorted(values)
        for i, v in enumerate(values, start=1):
            if i >= q * len(values):
                return v

    got = {r.contract: r for r in approx.approx_charge_quantiles_report(spark, odd).collect()}
    assert set(got) == set(groups)
    for contract, values in groups.items():
        row = got[contract]
        assert row.rows == len(values)
        for estimate, q in ((row.median_monthly_charges, 0.5), (row.p90_monthly_charges, 0.9)):
            target = exact(values, q)
            assert abs(estimate - target) <= 0.02 * abs(target) + 1e-9, (contract, q, estimate, target)
