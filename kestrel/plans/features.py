"""Feature jobs: drift baselines and reports on the visit log, fitted scalers
and encoders (fit on the training period, applied to every row), log
transforms and a saved two-step transform pipeline."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_timestamp
from kestrel.operators import drift as D
from kestrel.operators import transforms as T
from kestrel.operators.dedup import one_per_key, unique_visits
from kestrel.operators.splits import split_ordered as ordered_split
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.store import load_version, save_version
from kestrel.sources.tables import read_table

TRAIN_END = "2026-09-01T00:00:00"
SNAPSHOT, DRIFT_REPORT = "visit_feature_snapshot", "visit_drift_report"
VISIT_FEATURES = ["time_on_site", "age", "area_income", "internet_usage"]


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_visits(read_table(spark, base_dir, "ad_visits"))


def is_training_period(ts: str = "ts") -> F.Column:
    return F.col(ts) < utc_timestamp(TRAIN_END)


def _periods(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(visits, training period, production period).  The deduplicated
    visits feed several jobs (quantiles, moments, PSI bins), so they are
    persisted once instead of being re-shuffled by each job; callers
    unpersist the first frame once their results are written."""
    cols = ["visit_id", "ts", *VISIT_FEATURES]
    v = _visits(spark, base_dir).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    return v, v.where(is_training_period()), v.where(~is_training_period())


def feature_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-period summary per visit feature, stored as the next version of
    the drift baseline."""
    visits, train, _ = _periods(spark, base_dir)
    snap = D.feature_snapshot(train, VISIT_FEATURES)
    version = save_version(snap.coalesce(1), SNAPSHOT)
    visits.unpersist()
    return load_version(spark, SNAPSHOT, version).select(*snap.columns)


def _snapshot_sql() -> str:
    parts = []
    for f in VISIT_FEATURES:
        parts.append(
            f"""SELECT '{f}' AS feature, count({f}) AS n, avg({f}) AS mean, stddev_pop({f}) AS std,
  min({f})::DOUBLE AS min, max({f})::DOUBLE AS max, quantile_cont({f}, 0.0) AS q00,
  quantile_cont({f}, 0.25) AS q25, quantile_cont({f}, 0.5) AS q50, quantile_cont({f}, 0.75) AS q75,
  quantile_cont({f}, 1.0) AS q100 FROM v WHERE ts < TIMESTAMPTZ '2026-09-01 00:00:00+00'"""
        )
    return "WITH v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits)\n" + "\nUNION ALL\n".join(parts)


FEATURE_SNAPSHOT_SQL = _snapshot_sql()


def percentile_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute gap of the 5th, 50th and 95th percentiles per feature."""
    visits, train, prod = _periods(spark, base_dir)
    # the quantile passes run eagerly; what remains is a join of small tables
    gaps = D.percentile_gaps(train, prod, VISIT_FEATURES)
    visits.unpersist()
    return gaps


def drift_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean shift, deviation ratio, flag and PSI of production features
    against the training period; stores the baseline and the report as their
    next versions."""
    visits, train, prod = _periods(spark, base_dir)
    q = D.train_quantiles(train, VISIT_FEATURES)
    save_version(D.snapshot_from(train, VISIT_FEATURES, q).coalesce(1), SNAPSHOT)
    report = D.mean_shift(train, prod, VISIT_FEATURES).join(
        D.psi(train, prod, VISIT_FEATURES, quantiles=q), on="feature", how="left"
    )
    version = save_version(report.coalesce(1), DRIFT_REPORT)
    visits.unpersist()
    return load_version(spark, DRIFT_REPORT, version).select(*report.columns)


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores of time on site and internet usage with training-period
    mean and population deviation."""
    v = _visits(spark, base_dir)
    cols = ["time_on_site", "internet_usage"]
    sc = T.StandardScaler(cols).fit(v.where(is_training_period()))
    return sc.apply(v.select("visit_id", *cols), prefix="z_").select("visit_id", "z_time_on_site", "z_internet_usage")


STANDARD_SCALE_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits),
f AS (SELECT avg(time_on_site) mt, CASE WHEN stddev_pop(time_on_site) < 1e-12 THEN 1 ELSE stddev_pop(time_on_site) END st,
             avg(internet_usage) mi, CASE WHEN stddev_pop(internet_usage) < 1e-12 THEN 1 ELSE stddev_pop(internet_usage) END si
      FROM v WHERE ts < TIMESTAMPTZ '2026-09-01 00:00:00+00')
SELECT visit_id, (time_on_site - mt) / st AS z_time_on_site, (internet_usage - mi) / si AS z_internet_usage FROM v, f
"""


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """(x - median)/IQR of area income and age, fitted on the training period."""
    v = _visits(spark, base_dir)
    cols = ["area_income", "age"]
    sc = T.RobustScaler(cols).fit(v.where(is_training_period()))
    return sc.apply(v.select("visit_id", *cols), prefix="r_").select("visit_id", "r_area_income", "r_age")


ROBUST_SCALE_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits),
q AS (SELECT quantile_cont(area_income, 0.5) ma, quantile_cont(area_income, 0.75) - quantile_cont(area_income, 0.25) ia,
             quantile_cont(age, 0.5) mg, quantile_cont(age, 0.75) - quantile_cont(age, 0.25) ig
      FROM v WHERE ts < TIMESTAMPTZ '2026-09-01 00:00:00+00')
SELECT visit_id, (area_income - ma) / CASE WHEN ia < 1e-12 THEN 1 ELSE ia END AS r_area_income,
  (age - mg) / CASE WHEN ig < 1e-12 THEN 1 ELSE ig END AS r_age FROM v, q
"""


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max scaling of internet usage and time on site with training
    bounds, clipped into [0, 1], with the number of clipped cells per row."""
    v = _visits(spark, base_dir)
    cols = ["internet_usage", "time_on_site"]
    sc = T.MinMaxScaler(cols, clip=True).fit(v.where(is_training_period()))
    scaled = sc.apply(v.select("visit_id", *cols), prefix="m_")
    return scaled.select("visit_id", "m_internet_usage", "m_time_on_site", sc.clipped_cells().alias("clipped_cells"))


MINMAX_SCALE_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits),
f AS (SELECT min(internet_usage) li, CASE WHEN max(internet_usage) - min(internet_usage) < 1e-12 THEN 1
        ELSE max(internet_usage) - min(internet_usage) END ri,
        min(time_on_site) lt, CASE WHEN max(time_on_site) - min(time_on_site) < 1e-12 THEN 1
        ELSE max(time_on_site) - min(time_on_site) END rt
      FROM v WHERE ts < TIMESTAMPTZ '2026-09-01 00:00:00+00'),
r AS (SELECT visit_id, (internet_usage - li) / ri AS a, (time_on_site - lt) / rt AS b FROM v, f)
SELECT visit_id, least(greatest(a, 0), 1) AS m_internet_usage, least(greatest(b, 0), 1) AS m_time_on_site,
  (coalesce(a < 0 OR a > 1, false)::INT + coalesce(b < 0 OR b > 1, false)::INT)::INT AS clipped_cells FROM r
"""


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country codes 0..k-1 in sorted order, fitted on the training period;
    a country not seen in training fails the job."""
    v = _visits(spark, base_dir)
    codes = T.level_codes(v.where(is_training_period()), "country")
    return T.encode_levels(v.select("visit_id", "country"), "country", codes, "country_code")


ORDINAL_ENCODE_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits),
l AS (SELECT country, (row_number() OVER (ORDER BY country) - 1)::INT AS country_code FROM
      (SELECT DISTINCT country FROM v WHERE country IS NOT NULL AND ts < TIMESTAMPTZ '2026-09-01 00:00:00+00'))
SELECT visit_id, v.country, l.country_code FROM v LEFT JOIN l ON v.country = l.country
"""


def split_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest 80% of visits (by view time, then visit id) train, the rest test."""
    v = _visits(spark, base_dir).select("visit_id", "ts")
    return ordered_split(v, ["ts", "visit_id"], 0.8).select("visit_id", "split")


SPLIT_ORDERED_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits),
r AS (SELECT visit_id, row_number() OVER (ORDER BY ts, visit_id) AS k, count(*) OVER () AS n FROM v)
SELECT visit_id, CASE WHEN k <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""


def _claims_once(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, base_dir, "claims"), ["casenum"])


def log1p_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """log(1 + x) of loss and claimant age; negative inputs fail the job."""
    c = _claims_once(spark, base_dir).select("casenum", "loss", "clmage")
    t = T.Log1p(["loss", "clmage"]).fit(c)
    return t.apply(c, prefix="log_").select("casenum", "log_loss", "log_clmage")


LOG1P_TRANSFORM_SQL = """
SELECT casenum, ln(1 + loss) AS log_loss, ln(1 + clmage) AS log_clmage
FROM (SELECT DISTINCT ON (casenum) * FROM claims)
"""


def chained_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit log1p then standardisation on claims, save the fitted pipeline,
    reload it and apply the reloaded pipeline."""
    c = _claims_once(spark, base_dir).select("casenum", "loss", "clmage")
    cols = ["loss", "clmage"]
    pipe = T.Pipeline([T.Log1p(cols), T.StandardScaler(cols)]).fit(c)
    path = f"{run_dir(spark, 'chained_transform')}/pipeline"
    T.save_pipeline(spark, pipe, path)
    loaded = T.load_pipeline(spark, path)
    out = loaded.apply(c)
    return out.select("casenum", F.col("loss").alias("p_loss"), F.col("clmage").alias("p_clmage"))


CHAINED_TRANSFORM_SQL = """
WITH c AS (SELECT casenum, ln(1 + loss) AS l, ln(1 + clmage) AS a FROM (SELECT DISTINCT ON (casenum) * FROM claims)),
f AS (SELECT avg(l) ml, CASE WHEN stddev_pop(l) < 1e-12 THEN 1 ELSE stddev_pop(l) END sl,
             avg(a) ma, CASE WHEN stddev_pop(a) < 1e-12 THEN 1 ELSE stddev_pop(a) END sa FROM c)
SELECT casenum, (l - ml) / sl AS p_loss, (a - ma) / sa AS p_clmage FROM c, f
"""


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey gender one-hot encoded in long form, first sorted level dropped."""
    s = read_table(spark, base_dir, "salary_survey")
    levels = T.fit_levels(s, "gender")
    return T.one_hot_long(s, "resp_id", "gender", levels, drop_first=True)


ONE_HOT_SQL = """
WITH l AS (SELECT gender AS level FROM (SELECT DISTINCT gender FROM salary_survey WHERE gender IS NOT NULL)
           ORDER BY level OFFSET 1)
SELECT resp_id, level, coalesce((gender = level)::INT, 0) AS indicator FROM salary_survey, l
"""


INTAKE_FEATURES = ["time_on_site", "age", "area_income", "internet_usage"]
INTAKE_TRANSFORM = "visit_feature_transform"


def _intake_values() -> dict[str, Column]:
    values = {c: F.col(c).cast("double") for c in INTAKE_FEATURES}
    return values | {"area_income": F.log1p(values["area_income"])}


def checked_visits(visits: DataFrame) -> DataFrame:
    """Visits with the first reason that makes their features unusable, or NULL."""
    values = [F.col(c).cast("double") for c in INTAKE_FEATURES]
    missing, endless = F.lit(False), F.lit(False)
    for value in values:
        missing = missing | value.isNull()
        endless = endless | F.isnan(value) | (F.abs(value) == float("inf"))
    return visits.withColumn("reason", F.when(missing, "missing").when(endless, "not_finite").when(F.col("area_income") < 0, "negative"))


def apply_intake(checked: DataFrame, transform: DataFrame) -> DataFrame:
    """Feature vectors of accepted visits under a stored transform (one row per feature)."""
    steps = {r.feature: r for r in transform.collect()}
    scaled = [(value - F.lit(steps[c].mean)) / F.lit(steps[c].deviation) for c, value in _intake_values().items()]
    return checked.select("visit_id", "reason", F.when(F.col("reason").isNull(), F.array(*scaled)).alias("features"))


def visit_feature_intake(spark: SparkSession, base_dir: str, train_until: str = "2026-09-01") -> DataFrame:
    """Model-ready features of every visit, with incomes on a log scale and all
    features standardised over accepted visits before ``train_until``.  Saves
    the transform as a new version and writes rejected visits to quarantine."""
    checked = checked_visits(unique_visits(read_table(spark, base_dir, "ad_visits")))
    checked = write_table(checked.select("visit_id", "ts", *INTAKE_FEATURES, "reason"), f"{run_dir(spark, 'visit_feature_intake')}/checked")
    train = checked.where(F.col("reason").isNull() & (F.col("ts") < utc_timestamp(train_until)))
    values = _intake_values()
    fit = train.agg(*[f(v).alias(f"{c}_{f.__name__}") for c, v in values.items() for f in (F.avg, F.stddev_pop)]).first()
    rows = []
    for c in values:
        mean, deviation = fit[f"{c}_avg"] or 0.0, fit[f"{c}_stddev_pop"] or 0.0
        rows.append((c, mean, deviation if deviation >= 1e-12 else 1.0))
    save_version(spark.createDataFrame(rows, "feature string, mean double, deviation double"), INTAKE_TRANSFORM)
    write_table(checked.where("reason IS NOT NULL"), f"{run_dir(spark, 'visit_feature_intake')}/quarantine")
    return apply_intake(checked, load_version(spark, INTAKE_TRANSFORM))


VISIT_FEATURE_INTAKE_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits),
r AS (
  SELECT *, CASE WHEN time_on_site IS NULL OR age IS NULL OR area_income IS NULL OR internet_usage IS NULL THEN 'missing'
    WHEN NOT (isfinite(time_on_site) AND isfinite(area_income) AND isfinite(internet_usage)) THEN 'not_finite'
    WHEN area_income < 0 THEN 'negative' END AS reason
  FROM v
),
x AS (SELECT visit_id, ts, reason, CASE WHEN reason IS NULL THEN [time_on_site, age, ln(1 + area_income), internet_usage] END AS x FROM r),
f AS (
  SELECT avg(x[1]) AS m1, avg(x[2]) AS m2, avg(x[3]) AS m3, avg(x[4]) AS m4,
    stddev_pop(x[1]) AS s1, stddev_pop(x[2]) AS s2, stddev_pop(x[3]) AS s3, stddev_pop(x[4]) AS s4
  FROM x WHERE reason IS NULL AND ts < TIMESTAMPTZ '2026-09-01 00:00:00+00'
)
SELECT visit_id, reason, CASE WHEN reason IS NULL THEN [(x[1] - m1) / s1, (x[2] - m2) / s2, (x[3] - m3) / s3, (x[4] - m4) / s4] END AS features
FROM x, f
"""
