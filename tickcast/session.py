"""Session settings and the shared output folder.

Jobs that write files (exports, reports, the model store, streaming
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so
written tables survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import pathlib
import shutil
import tempfile

from pyspark.sql import SparkSession

from tickcast.sources import paths

# Settings of the sessions that ``build_session`` makes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "tickcast",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it."""
    package = pathlib.Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tickcast-package-')}/{package.name}", "zip",
                                  package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def stream_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder that keeps a stream's state over one input folder while the input grows."""
    digest = hashlib.sha1(paths.qualified(spark, data_dir).encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "tickcast", digest, *parts])


def job_dir(spark: SparkSession, data_dir: str, *parts: str, tables: tuple[str, ...] = ("daily_bars", "tickers")) -> str:
    """A folder for one job's outputs over the present state of the tables that it reads.

    The name covers the tables' files with their sizes and times. A stopped job therefore resumes in its own
    folder, while a run over changed tables starts afresh and keeps nothing of what no longer holds.
    """
    state = "".join(f"{name}:{paths.state(spark, f'{data_dir}/{name}.parquet')}" for name in tables)
    return stream_dir(spark, data_dir, "state-" + hashlib.sha1(state.encode()).hexdigest()[:12], *parts)
