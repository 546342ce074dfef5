"""Spark session defaults and the shared working folder.

The engine never creates a session behind the caller's back: every public
function takes the caller's ``SparkSession``.  ``local_session`` is a
convenience for scripts and tests on one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed join
# partitions; UTC keeps date and hour boundaries independent of the machine.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "etlforge", **conf: str) -> SparkSession:
    """A local-mode session with the engine's defaults."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    settings.setdefault("spark.driver.memory", "8g")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach.  Only a local-mode session without that setting gets a fresh
    temporary folder of its own, which is then registered as its checkpoint
    folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder "
            "for checkpoints and intermediate tables")
    folder = tempfile.mkdtemp(prefix="etlforge-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared folder and read back.

    This cuts the lineage: what was written survives lost executors and is
    not computed again.  The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    written = spark.read.schema(df.schema).parquet(path)
    _saved[written] = path
    return written


# Where each table that ``saved`` returned lies
_saved: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned, once everything built from them is written."""
    for table in tables:
        spark, path = table.sparkSession, _saved.pop(table)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    if tables:
        free_shuffles(tables[0].sparkSession)


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished queries deleted.

    Spark does so when the driver's memory is tidied up, which long jobs may
    not see before the disks are full.
    """
    spark._jvm.System.gc()
