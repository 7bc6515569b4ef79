"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: event times are zone-less wall-clock values, so
# the session zone is pinned; adaptive execution coalesces small shuffles,
# splits skewed join partitions and turns joins whose measured side is small
# into broadcasts.  Constraint propagation is off: on the wide load plans
# (20 typed columns carried through many aliases and joins) inferring
# filters from constraints grows combinatorially and dominated planning time,
# while the filters it would add are already written explicitly.  A load of the
# daily cycle compiles more than the 100 classes that Spark keeps by default, so
# without more room every load would compile all of them again.
SESSION_DEFAULTS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # a static setting fixed at start-up
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder the session names in ``spark.checkpoint.dir``.  Where
    none is named, a folder under the session's warehouse directory is used.
    The folder is also registered as the context's checkpoint folder (once),
    so that ``DataFrame.checkpoint`` works.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        base = spark.conf.get("spark.sql.warehouse.dir")
        d = base.rstrip("/") + "/_ledgerlake_checkpoints"
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerlake/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Jobs that run Python on executors (workbook decoding and export, corpus
    operators) need the package there.  A zip of it is handed to the context,
    which serves it to the executors whatever storage the cluster uses.
    """
    import tempfile
    import zipfile
    from pathlib import Path

    import ledgerlake

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(ledgerlake.__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="ledgerlake-")) / "ledgerlake.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for file in sorted(package.rglob("*.py")):
            z.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
