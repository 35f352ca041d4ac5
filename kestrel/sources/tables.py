"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (never inferring it) keeps types stable across
files and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.session import table_path

SCHEMAS: dict[str, str] = {
    "invoice_lines": (
        "invoice_no string, stock_code string, description string, quantity int, "
        "invoice_ts timestamp, unit_price double, customer_id bigint, country string"
    ),
    "ad_spend": (
        "ad_id bigint, campaign string, report_date date, impressions int, clicks int, "
        "cost int, loaded_at timestamp"
    ),
    "ad_visits": (
        "visit_id bigint, ad_id bigint, ts timestamp, ingest_ts timestamp, time_on_site double, "
        "age int, area_income double, internet_usage double, ad_topic string, city string, "
        "male int, country string, clicked int"
    ),
    "claims": (
        "casenum bigint, attorney int, clmsex int, clminsur int, seatbelt int, clmage int, "
        "loss double"
    ),
    "salary_survey": (
        "resp_id bigint, age double, gender string, education string, job_title string, "
        "years_experience double, salary double"
    ),
    "house_sales": (
        "sale_id bigint, price int, living_area int, bathrooms double, bedrooms int, "
        "lot_size double, age int, fireplace int"
    ),
    "staff": (
        "emp_id bigint, emp_name string, age int, gender string, doj date, dept_id int, "
        "city string, salary double"
    ),
    "departments": "dept_id int, dept_name string",
    "score_requests": (
        "request_id bigint, endpoint string, sent_ts timestamp, received_ts timestamp, "
        "body string"
    ),
    "model_scores": (
        "score_id bigint, model_version string, split string, y_true int, y_score double"
    ),
    "model_artifacts": (
        "model_version string, schema_version string, kind string, n_features int, "
        "weights array<double>, bias double, mu array<double>, sigma array<double>, "
        "created_ts timestamp"
    ),
    "threshold_policies": (
        "policy_version string, threshold double, metric_used string, validation_auc double, "
        "date_utc date, effective_ts timestamp"
    ),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
