"""Session helpers: a UTC session for local runs and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewatch",
                  driver_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    The jobs are written for UTC; adaptive execution is left on so that Spark can
    coalesce small shuffles, split skewed partitions and turn joins whose measured
    side is small into broadcast joins at run time.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All jobs read and label time in UTC, so the session zone is set to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    It is the one named by ``spark.checkpoint.dir``, or else the context's checkpoint
    folder. Only a session that runs in a single process gets a temporary folder when
    neither is set; a cluster session without a shared folder is an error, because its
    executors could not read each other's files.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(base)
        return base.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-"))
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    This cuts the lineage at a table that outlives any executor; later steps read only
    the columns they need from it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The storage that holds ``path``, any that Spark can reach, and the path in its terms."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    files, target = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder; the folder that ``to`` lies in is made if needed."""
    files, source = _file_system(spark, path)
    target = _file_system(spark, to)[1]
    files.mkdirs(target.getParent())
    if files.exists(target) or not files.rename(source, target):
        raise OSError(f"{path} can't be moved to {to}.")
