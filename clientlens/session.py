"""Session helpers: building a session for local runs and stable checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_CHECKPOINTS: dict[int, str] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "clientlens",
    extra: dict | None = None,
) -> SparkSession:
    """A session tuned for the analyses: AQE on, UTC, no UI server."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taking it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by the session's
    configuration. Only a local-mode session without that setting gets a fresh
    temporary folder, since there the local disk is the only storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_CHECKPOINTS:
            _LOCAL_CHECKPOINTS[key] = tempfile.mkdtemp(prefix="clientlens-ckpt-")
        sc.setCheckpointDir(_LOCAL_CHECKPOINTS[key])
        return sc.getCheckpointDir() or _LOCAL_CHECKPOINTS[key]
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder; ranking and iterative jobs cut lineage there"
    )


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result must not be recomputed differently (sampled range
    bounds, generated row numbers) and to keep iterative plans short.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the checkpoint folder and read again.

    For loops of joins: a checkpoint keeps the estimated size of what it came
    from, which such a loop multiplies in every round.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[int] = set()


def ensure_python_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run its Arrow/pandas functions.

    When the package is installed on the workers this is a no-op in effect;
    otherwise a zip of the package is added to the context once.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" not in package_dir:
        target = os.path.join(tempfile.mkdtemp(prefix="clientlens-py-"), "clientlens.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            root = os.path.dirname(package_dir)
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(target)
    _SHIPPED.add(key)
