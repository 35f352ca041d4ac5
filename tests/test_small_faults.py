"""Cases that once gave wrong answers: empty strings in CSV, rare white space, integer division, NaN in pipelines, odd request bodies."""

import json
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kestrel.functions.columns import int_divide
from kestrel.functions.text import clean_text
from kestrel.operators import scoring
from kestrel.operators.transforms import Pipeline, StandardScaler
from kestrel.session import run_dir
from kestrel.sources.csv import read_csv, write_csv
from kestrel.sources.store import load_version, save_version


def test_empty_strings_survive_csv(spark):
    rows = [(1, ""), (2, None), (3, '""'), (4, ' a "b",\n')]
    path = run_dir(spark, "test_csv")
    write_csv(spark.createDataFrame(rows, "id int, text string"), path)
    assert sorted(tuple(r) for r in read_csv(spark, path, "id int, text string").collect()) == rows


def test_rare_white_space_is_stripped(spark):
    text = "\x85\x1c  Ab c ﻿"
    assert spark.createDataFrame([(text,)], "t string").select(clean_text(F.col("t"))).first()[0] == "ab c"


def test_integer_division(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (2**62 + 1, 1), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(int_divide("a", "b")).collect()] == [3, -3, 2**62 + 1, None]


@pytest.mark.parametrize("bad", [math.nan, math.inf])
def test_pipelines_reject_what_is_not_finite(spark, bad):
    good, broken = (spark.createDataFrame([(1.0,), (x,)], "x double") for x in (3.0, bad))
    with pytest.raises(ValueError):
        Pipeline([StandardScaler(["x"])]).fit(broken)
    with pytest.raises(PySparkException):
        Pipeline([StandardScaler(["x"])]).fit(good).apply(broken).collect()


def test_request_bodies_are_read_as_json(spark):
    """Made-up bodies; json.loads says what each one is."""
    bodies = [
        '{"a": {"features": ["a"]}, "schema_version": "1", "features": [1, 2.5]}',
        '{"a": {"schema_version": "1"}, "schema_version": 1, "features": [1]}',
        '{"schema_version": "1", "features": [1]} {"x": 1}',
        '{"schema_version": "1", "features": [1]}, {"x": 1}',
        '{"schema_version": "1", "features": [NaN, -Infinity, 1e3, 12345678901234567890123]}',
        '{"schema_version": "1", "features": ["NaN"]}',
        '{"schema_version": "1", "features": [1, null]}',
        '{"schema_version": "1", "features": [1, true]}',
        '{"schema_version": "1", "features": []}',
        '{"schema_version": "1"}', "[]", "", "{", None,
    ]

    def expected(body):
        try:
            value = json.loads(body or "")
        except ValueError:
            return None
        if not isinstance(value, dict) or not isinstance(value.get("schema_version"), str) or not isinstance(value.get("features"), list):
            return None
        numbers = all(isinstance(x, int | float) and not isinstance(x, bool) for x in value["features"])
        return [float(x) for x in value["features"]] if numbers else None

    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(scoring.parse_request(F.col("body")).alias("p"))
    assert [str(r["p"]["features"]) for r in df.collect()] == [str(expected(b)) for b in bodies]


def test_stored_versions_stay_readable(spark):
    name = run_dir(spark, "test_store").rsplit("/", 1)[1]
    assert [save_version(spark.range(n), name) for n in (1, 2)] == [1, 2]
    assert (load_version(spark, name).count(), load_version(spark, name, 1).count()) == (2, 1)


def test_many_rows_make_several_csv_files(spark):
    path = f"{run_dir(spark, 'test_csv')}/rows"
    write_csv(spark.range(600_000).coalesce(1), path)
    back = read_csv(spark, path, "id long")
    assert (len(back.inputFiles()), back.distinct().count()) == (2, 600_000)
