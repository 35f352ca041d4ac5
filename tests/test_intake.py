"""Markers of missing values become NULL, on small made-up tables."""

import math

import pytest

from kestrel.plans.intake import TABLES, intake_dir, missing_value_intake
from kestrel.session import run_dir, table_path
from kestrel.sources.tables import SCHEMAS, read_table

SURVEY = [
    (1, math.nan, " ? ", "PhD ", "", 1.0, math.inf),
    (2, 30.0, "\t\n", "lost ??", "?", None, 0.0),
    (2, 30.0, "\t\n", "lost ??", "?", None, 0.0),
    (3, None, None, " a", "??", math.nan, -math.inf),
]


@pytest.fixture
def raw(spark):
    folder = run_dir(spark, "test_intake")
    for name in TABLES:
        spark.createDataFrame(SURVEY if name == "salary_survey" else [], SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def test_missing_value_intake(spark, raw):
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in missing_value_intake(spark, raw).collect()}
    assert len(report) == sum(len(read_table(spark, raw, name).columns) for name in TABLES)
    assert {c: v for (name, c), v in report.items() if name == "salary_survey"} == {
        "resp_id": (4, 0, 0, 0.0),
        "age": (4, 1, 1, 0.5),
        "gender": (4, 1, 3, 1.0),
        "education": (4, 0, 0, 0.0),
        "job_title": (4, 0, 3, 0.75),
        "years_experience": (4, 2, 1, 0.75),
        "salary": (4, 0, 0, 0.0),
    }
    assert report["claims", "loss"] == (0, 0, 0, None)
    folder = intake_dir(spark)
    assert sorted(map(repr, read_table(spark, folder, "salary_survey").collect())) == sorted(
        f"Row(resp_id={r[0]}, age={r[1]}, gender=None, education={r[3]!r}, job_title={r[4]!r}, years_experience={r[5]}, salary={r[6]})"
        for r in [
            (1, None, None, "PhD ", None, 1.0, math.inf),
            (2, 30.0, None, "lost ??", None, None, 0.0),
            (2, 30.0, None, "lost ??", None, None, 0.0),
            (3, None, None, " a", "??", None, -math.inf),
        ]
    )
    again = {(r.table_name, r.column_name): tuple(r)[2:] for r in missing_value_intake(spark, folder).collect()}
    assert again == {key: (rows, nulls + markers, 0, share) for key, (rows, nulls, markers, share) in report.items()}
