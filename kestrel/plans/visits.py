"""Ad visit log jobs: frequencies, box-plot numbers per country, click
profiles and headline word statistics.  Repeated deliveries of a visit are
counted once unless a job says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import profile as Pr
from kestrel.operators import visits as V
from kestrel.operators.dedup import unique_visits
from kestrel.sources.tables import read_table

FEATURES = ["time_on_site", "age", "area_income", "internet_usage"]

UNIQUE_VISITS_CTE = "v AS (SELECT DISTINCT ON (visit_id) * FROM ad_visits)"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_visits")


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_visits(_raw(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and share of each country over all log rows, mode flagged."""
    return Pr.value_counts(_raw(spark, base_dir), "country")


VALUE_COUNTS_SQL = """
WITH c AS (SELECT country, count(*) AS n FROM ad_visits WHERE country IS NOT NULL GROUP BY 1),
m AS (SELECT arg_min(country, (-n, country)) AS mode, sum(n) AS total FROM c)
SELECT country, n, n / total AS share, country = mode AS is_mode FROM c, m
"""


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of area income per country."""
    return Pr.box_stats(_visits(spark, base_dir), "area_income", "country")


BOX_STATS_SQL = f"""
WITH {UNIQUE_VISITS_CTE},
q AS (
  SELECT country, count(area_income) AS n, quantile_cont(area_income, 0.25) AS q1,
    quantile_cont(area_income, 0.5) AS median, quantile_cont(area_income, 0.75) AS q3
  FROM v WHERE area_income IS NOT NULL GROUP BY country
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.country, f.n, q1, median, q3,
  min(area_income) FILTER (WHERE area_income BETWEEN lo AND hi) AS whisker_low,
  max(area_income) FILTER (WHERE area_income BETWEEN lo AND hi) AS whisker_high,
  count(*) FILTER (WHERE area_income < lo OR area_income > hi) AS outliers
FROM f JOIN v ON v.country = f.country AND v.area_income IS NOT NULL
GROUP BY f.country, f.n, q1, median, q3
"""


def click_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, clicks and click rate per UTC hour with the peak hour."""
    return V.click_hour_profile(_visits(spark, base_dir))


CLICK_HOUR_PROFILE_SQL = f"""
WITH {UNIQUE_VISITS_CTE},
h AS (SELECT hour(timezone('UTC', ts))::INT AS hour, count(*) AS views, count(*) FILTER (WHERE clicked = 1) AS clicks
      FROM v GROUP BY 1),
p AS (SELECT arg_min(hour, (-clicks, hour)) AS peak FROM h)
SELECT hour, views, clicks, clicks / views AS click_rate, hour = peak AS is_peak FROM h, p
"""


def click_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean of each numeric feature for clicked and not clicked."""
    return V.feature_means_by_outcome(_visits(spark, base_dir), FEATURES)


CLICK_FEATURE_MEANS_SQL = f"""
WITH {UNIQUE_VISITS_CTE}
SELECT clicked, count(*) AS n, avg(time_on_site) AS mean_time_on_site, avg(age) AS mean_age,
  avg(area_income) AS mean_area_income, avg(internet_usage) AS mean_internet_usage
FROM v GROUP BY clicked
"""


def word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive word counts over ad headlines, with word length."""
    return V.word_frequency(_visits(spark, base_dir), "ad_topic")


WORD_FREQUENCY_SQL = f"""
WITH {UNIQUE_VISITS_CTE},
w AS (SELECT unnest(regexp_split_to_array(ad_topic, '\\s+')) AS word FROM v)
SELECT word, count(*) AS n, length(word)::INT AS length FROM w WHERE word <> '' GROUP BY word
"""


def text_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vowels, reversed word order and palindrome flag per distinct headline."""
    return V.text_features(_raw(spark, base_dir), "ad_topic")


TEXT_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ad_topic FROM ad_visits WHERE ad_topic IS NOT NULL)
SELECT ad_topic,
  (length(ad_topic) - length(regexp_replace(lower(ad_topic), '[aeiou]', '', 'g')))::INT AS vowels,
  array_to_string(list_reverse(list_filter(regexp_split_to_array(ad_topic, '\\s+'), lambda x: x <> '')), ' ')
    AS reversed_words,
  regexp_replace(lower(ad_topic), '\\s+', '', 'g') = reverse(regexp_replace(lower(ad_topic), '\\s+', '', 'g'))
    AS is_palindrome
FROM t
"""
