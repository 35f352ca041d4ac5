"""Named tables with rising versions, kept where later jobs find them.

The root is ``spark.kestrel.store.dir`` if the session sets it, else a folder
below ``spark.checkpoint.dir``.  A version is complete once its ``_SUCCESS``
file exists; readers never see one that is still being written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kestrel.session import shared_dir

STORE_KEY = "spark.kestrel.store.dir"


def store_path(spark: SparkSession, name: str) -> str:
    root = spark.conf.get(STORE_KEY, None) or f"{shared_dir(spark)}/kestrel/store"
    return f"{root.rstrip('/')}/{name}"


def _versions(spark: SparkSession, name: str, complete: bool) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(store_path(spark, name))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = []
    for status in files.listStatus(folder):
        label = status.getPath().getName()
        done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if label.startswith("version=") and (not complete or files.exists(done)):
            found.append(int(label.removeprefix("version=")))
    return sorted(found)


def latest_version(spark: SparkSession, name: str) -> int | None:
    """The newest complete version of a stored table, or None."""
    return max(_versions(spark, name, complete=True), default=None)


def load_version(spark: SparkSession, name: str, version: int | None = None) -> DataFrame:
    """A stored table in the given version, by default the newest."""
    version = latest_version(spark, name) if version is None else version
    if version is None:
        raise LookupError(f"no version of {name} is stored")
    return spark.read.parquet(f"{store_path(spark, name)}/version={version}")


def save_version(df: DataFrame, name: str) -> int:
    """Write ``df`` as the next version of ``name``; earlier versions stay as they are."""
    spark = df.sparkSession
    while True:
        version = max(_versions(spark, name, complete=False), default=0) + 1
        try:
            df.write.mode("errorifexists").parquet(f"{store_path(spark, name)}/version={version}")
            return version
        except AnalysisException as error:
            if "PATH_ALREADY_EXISTS" not in str(error):
                raise
