"""Intake of the raw tables: one written copy in which missing values are NULL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.clean import markers_to_null, missing_values
from kestrel.session import run_dir, table_path
from kestrel.sources.store import load_version, save_version
from kestrel.sources.tables import read_table

TABLES = ["invoice_lines", "ad_spend", "ad_visits", "claims", "salary_survey", "house_sales", "staff"]
REPORT = "missing_value_intake"


def missing_value_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw tables with NULL in place of empty text, '?' and NaN, and
    report per column how much is missing.

    The copies lie in a new folder, named as the raw tables are, so that every
    job can read them instead; :func:`intake_dir` finds them.
    """
    folder = run_dir(spark, REPORT)
    reports = []
    for name in TABLES:
        raw = read_table(spark, base_dir, name)
        markers_to_null(raw).write.parquet(table_path(folder, name))
        reports.append(missing_values(raw).select(F.lit(name).alias("table_name"), "*"))
    report = reduce(DataFrame.unionByName, reports).withColumn("folder", F.lit(folder))
    return load_version(spark, REPORT, save_version(report.coalesce(1), REPORT)).drop("folder")


def intake_dir(spark: SparkSession, version: int | None = None) -> str:
    """Where an intake, by default the newest, has written its tables."""
    return load_version(spark, REPORT, version).first()["folder"]
