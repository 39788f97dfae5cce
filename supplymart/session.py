"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import pathlib
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle
# sizes from runtime statistics and splits skewed join partitions; the session
# time zone is pinned so that timestamp arithmetic is reproducible.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "supplymart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; the reliable-checkpoint directory of the
    context is used when only that was set. Jobs never fall back to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where marts are written: ``supplymart.output.dir`` or the SQL warehouse."""
    root = spark.conf.get("supplymart.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/supplymart"
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """A short stable name for an input folder, so state kept for one source
    never mixes with another's."""
    norm = os.path.normpath(path)
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the session's Python workers, once per application.

    Workers need it to run the package's Python functions; a cluster that has it
    installed, or got it with ``--py-files``, loses nothing.
    """
    context = spark.sparkContext
    if hasattr(context, "_supplymart_source"):
        return
    package = pathlib.Path(__file__).parent
    # Spark fetches the archive whenever an executor joins, so it stays until this process ends.
    context._supplymart_source = tempfile.TemporaryDirectory(prefix="supplymart-source-")
    archive = os.path.join(context._supplymart_source.name, f"supplymart-{context.applicationId}.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
