"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on. AQE re-plans joins and coalesces partitions
# at run time; the UTC zone keeps any timestamp display stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "riskloom",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it so that every
    executor sees them and lineage can be cut safely. When the session names
    no such folder, a local run gets one made and registered once; a cluster run
    fails, since its executors would not see each other's files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="riskloom-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/riskloom/{job}/{uuid.uuid4().hex}"


TASK_ROWS = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks a shuffle of all rows of a stored table needs, so that no task's share grows with the table."""
    return -(-df.count() // TASK_ROWS)


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks; left to Spark where its usual number is enough.

    Spark merges small shares until there are as few as the cluster has cores, so more than that are never left to it.
    """
    spark = df.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys) if tasks > usual else df


def materialize(df, job: str = "stage", tasks: int = 0):
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing upstream stages) and lets several consumers share one
    computation. Cheaper than an RDD checkpoint, which computes its input
    twice and serialises row by row. The shuffles of ``df`` get ``tasks`` tasks
    where that is more than Spark's usual number.
    """
    spark, setting = df.sparkSession, "spark.sql.shuffle.partitions"
    path, usual = new_run_dir(spark, job), spark.conf.get(setting)
    spark.conf.set(setting, str(max(tasks, int(usual))))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, usual)
    return spark.read.parquet(path)
