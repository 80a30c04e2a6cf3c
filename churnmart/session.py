"""Session settings and shared scratch locations.

Intermediate data that must survive executor loss (checkpoints, the tables a
query run writes) goes to the shared folder named by ``spark.checkpoint.dir``.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are designed for; a cluster's own values take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "churnmart", **conf: str) -> SparkSession:
    """A session with the recommended settings (UI off); extra ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_CHECKPOINT_LOCK = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session.

    Unset on a local session, a private temporary folder is used; unset on a
    cluster it is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    with _CHECKPOINT_LOCK:
        return _set_checkpoint_dir(spark)


def _set_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="churnmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make a pure-Python package importable by Python workers, once per application.

    Functions run in ``mapInPandas`` refer to their module by name; executors
    that do not have the package installed get it as a zip through
    ``addPyFile``, which Spark distributes with the job.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, module.__name__)
    if key in _SHIPPED:
        return
    root = Path(module.__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="churnmart-pyfiles-")) / f"{module.__name__}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(root.rglob("*.py")):
            z.write(f, f.relative_to(root.parent).as_posix())
    sc.addPyFile(str(target))
    _SHIPPED.add(key)
