"""CSV sink and source with a header and a declared schema.

The writer quotes fields that need it, writes NULL as an empty unquoted field
(while an empty string is written as ``""``), and writes timestamps in ISO
form with microseconds and UTC offset, so reading the files back with the
same declared schema reproduces the rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "timestampFormat": TS_FORMAT,
    "quoteAll": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Fields may hold line breaks, so a file cannot be read in parts and must not get large.
_WRITE = _OPTIONS | {"nullValue": "", "emptyValue": '""', "maxRecordsPerFile": "500000"}
# An unquoted empty field is NULL whatever nullValue says; a quoted one stays an empty string
# as long as nullValue is something else.
_READ = _OPTIONS | {"nullValue": "\x00"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV part files with a header row."""
    df.write.mode(mode).options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with a declared schema."""
    return (
        spark.read.schema(schema)
        .options(**_READ)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


def scan_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, drop_index: bool = False
) -> DataFrame:
    """Read CSV files with a header: quoted fields (including line breaks)
    are honoured, types come from ``schema`` or are inferred, and with
    ``drop_index`` a leading unnamed index column (an empty header, as
    pandas writes) is dropped."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", "true").csv(path)
    if drop_index and df.columns and df.columns[0] in ("_c0", "", "Unnamed: 0"):
        df = df.drop(df.columns[0])
    return df
