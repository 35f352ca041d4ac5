import pytest

from kestrel.plans import claims, houses, survey, visits
from tests.oracle import assert_same, duck

CASES = [
    (survey.keyword_category, survey.KEYWORD_CATEGORY_SQL, ["resp_id"]),
    (survey.clean_text, survey.CLEAN_TEXT_SQL, ["job_title"]),
    (survey.replace_values, survey.REPLACE_VALUES_SQL, ["resp_id"]),
    (survey.impute_survey, survey.IMPUTE_SURVEY_SQL, ["resp_id"]),
    (survey.distinct_values, survey.DISTINCT_VALUES_SQL, ["column_name"]),
    (claims.duplicate_profile, claims.DUPLICATE_PROFILE_SQL, None),
    (claims.aggregate_expression, claims.AGGREGATE_EXPRESSION_SQL, None),
    (claims.bucketize, claims.BUCKETIZE_SQL, ["band"]),
    (claims.iqr_outliers, claims.IQR_OUTLIERS_SQL, None),
    (claims.iqr_cap, claims.IQR_CAP_SQL, None),
    (houses.describe_numeric, houses.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (houses.correlation_matrix, houses.CORRELATION_MATRIX_SQL, ["x", "y"]),
    (houses.histogram, houses.HISTOGRAM_SQL, ["bin"]),
    (visits.value_counts, visits.VALUE_COUNTS_SQL, ["country"]),
    (visits.box_stats, visits.BOX_STATS_SQL, ["country"]),
    (visits.click_hour_profile, visits.CLICK_HOUR_PROFILE_SQL, ["hour"]),
    (visits.click_feature_means, visits.CLICK_FEATURE_MEANS_SQL, ["clicked"]),
    (visits.word_frequency, visits.WORD_FREQUENCY_SQL, ["word"]),
    (visits.text_features, visits.TEXT_FEATURES_SQL, ["ad_topic"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), keys, rel=1e-7, abs_=1e-7)


def test_keyword_rules_are_case_blind_and_ordered(spark):
    from pyspark.sql import functions as F

    from kestrel.functions.text import keyword_category

    df = spark.createDataFrame(
        [("Director of Data",), ("DATA scientist",), ("hr partner",), ("Chef",), (None,)], "t string"
    )
    got = [r.c for r in df.select(keyword_category(F.col("t")).alias("c")).collect()]
    # 'cto' occurs inside 'director', so the first title is Executive by substring rules
    assert got == ["Executive", "Data", "Finance_HR", "Operations_Other", None]


def test_iqr_cap_is_idempotent(spark, sf001):
    from kestrel.operators import clean as K

    c = claims._claims(spark, sf001)
    fences = K.fences_dict(K.iqr_fences(c, ["clmage", "loss"]))
    once = K.cap(c, fences)
    twice = K.cap(once, fences)
    assert once.exceptAll(twice).count() == 0


@pytest.mark.parametrize("accuracy", [8, 50, 10_000])
def test_quantiles_agree_with_numpy(spark, accuracy):
    """Also with brackets so wide or narrow that they cut through ties, and with many groups."""
    import numpy as np

    from kestrel.operators.ordered import exact_quantiles

    rng = np.random.default_rng(3)
    vals = [(g, float(v)) for g in ("a", "b", "c") for v in rng.integers(0, 40, size=257 if g != "c" else 1)]
    vals += [(f"d{i}", float(v)) for i in range(300) for v in rng.normal(size=3)]
    vals += [("a", None), ("b", 5.0), ("b", 5.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(vals, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    found = {r.g: r for r in exact_quantiles(df, ["v"], probs, group_cols=["g"], accuracy=accuracy).collect()}
    assert set(found) == {g for g, _ in vals}
    for g, row in found.items():
        own = np.array([v for k, v in vals if k == g and v is not None])
        assert row.n == len(own)
        assert [row[f"q_{i}"] for i in range(len(probs))] == pytest.approx(np.quantile(own, probs).tolist(), abs=1e-12)
