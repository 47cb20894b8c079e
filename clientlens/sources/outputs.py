"""Where jobs write their tables and how.

Outputs go under ``spark.clientlens.output.dir`` when the session names one;
otherwise inside the session's checkpoint folder, which on a cluster is shared
storage. Jobs that resume have a lasting folder there, others a fresh one per run.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from clientlens.session import ensure_checkpoint_dir

OUTPUT_CONF = "spark.clientlens.output.dir"


def output_dir(spark: SparkSession, job: str) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = os.path.join(ensure_checkpoint_dir(spark), "clientlens-output")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


#: Export files that a job has started on, and whether it has taken them in.
_FILES = "path string, size long, modified long, done boolean"


def export_files(spark: SparkSession, exports: str) -> set[tuple[str, int, int]]:
    """(path, size, modification time) of every data file that a path or pattern names."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(exports)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = set()
    for place in fs.globStatus(pattern) or []:
        files = fs.listFiles(place.getPath(), True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return found


class Resumed:
    """The lasting folder of one job over the exports of one place, where a later call goes on.

    The folder is named by the exports' path and remembers which files the job took
    in. When one of those has been replaced or removed, what was built from it no
    longer holds: the job then starts anew in the next folder. Earlier ones stay.
    """

    def __init__(self, spark: SparkSession, job: str, exports: str):
        self.spark = spark
        name = hashlib.sha256(exports.encode()).hexdigest()[:12]
        root = os.path.join(os.path.dirname(output_dir(spark, job)), f"{job}-of-{name}")
        there, number, known = export_files(spark, exports), 0, []
        while path_exists(spark, os.path.join(root, f"run-{number}", "files")):
            known = spark.read.schema(_FILES).parquet(os.path.join(root, f"run-{number}", "files")).collect()
            if {tuple(f)[:3] for f in known} <= there:
                break
            number, known = number + 1, []
        self.path = os.path.join(root, f"run-{number}")
        self._new = sorted(there - {tuple(f)[:3] for f in known if f["done"]})
        self._note(False)

    @property
    def new_files(self) -> list[str]:
        """Paths of the files that no finished run has taken in."""
        return [path for path, *_ in self._new]

    def folder(self, *names: str) -> str:
        return os.path.join(self.path, *names)

    def finish(self) -> None:
        """Remember that the new files are taken in."""
        self._note(True)

    def _note(self, done: bool) -> None:
        if self._new:
            rows = self.spark.createDataFrame([(*file, done) for file in self._new], _FILES)
            rows.coalesce(1).write.mode("append").parquet(self.folder("files"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest fully written version of a versioned table (optionally older than ``before``)."""
    versions = [v for v in _versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(os.path.join(root, f"v={version}"))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a complete snapshot as version ``version``; rewriting the same version is idempotent."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"v={version}"))


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    v = latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, root, v, schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completely written Parquet table (with its _SUCCESS marker) is at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
