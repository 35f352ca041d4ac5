"""Salary survey jobs: title categories, text normalisation, spelling
variants, imputation and distinct-value profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import clean_text as clean_col
from kestrel.functions.text import keyword_category as category_col
from kestrel.operators import clean as K
from kestrel.operators import profile as Pr
from kestrel.sources.tables import read_table

# Spelling variants of education levels, after lower-casing and trimming.
EDUCATION_SYNONYMS = {"master's degree": "master's", "bachelor's degree": "bachelor's"}


def _survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "salary_survey")


def keyword_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten job-title categories from ordered substring rules."""
    s = _survey(spark, base_dir)
    return s.select("resp_id", "job_title", category_col(F.col("job_title")).alias("job_category"))


KEYWORD_CATEGORY_SQL = """
WITH t AS (SELECT resp_id, job_title, lower(job_title) AS l FROM salary_survey)
SELECT resp_id, job_title, CASE
  WHEN l IS NULL THEN NULL
  WHEN l LIKE '%chief%' OR l LIKE '%ceo%' OR l LIKE '%cto%' OR l LIKE '%cfo%' THEN 'Executive'
  WHEN l LIKE '%director%' OR l LIKE '%vp%' THEN 'Director'
  WHEN l LIKE '%manager%' THEN 'Manager'
  WHEN l LIKE '%senior%' OR l LIKE '%principal%' THEN 'Senior_Individual'
  WHEN l LIKE '%junior%' THEN 'Junior_Individual'
  WHEN l LIKE '%engineer%' OR l LIKE '%developer%' OR l LIKE '%software%' OR l LIKE '%architect%'
    THEN 'Engineering'
  WHEN l LIKE '%data%' OR l LIKE '%scientist%' OR l LIKE '%analyst%' THEN 'Data'
  WHEN l LIKE '%sales%' OR l LIKE '%marketing%' OR l LIKE '%business development%' THEN 'Sales_Marketing'
  WHEN l LIKE '%finance%' OR l LIKE '%financial%' OR l LIKE '%accountant%' OR l LIKE '%hr%'
    OR l LIKE '%human resources%' THEN 'Finance_HR'
  ELSE 'Operations_Other' END AS job_category
FROM t
"""


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct job title with its stripped, lower-cased form."""
    titles = _survey(spark, base_dir).where(F.col("job_title").isNotNull()).select("job_title").distinct()
    return titles.select("job_title", clean_col(F.col("job_title")).alias("clean"))


CLEAN_TEXT_SQL = """
SELECT job_title, lower(regexp_replace(job_title, '^\\s+|\\s+$', '', 'g')) AS clean
FROM (SELECT DISTINCT job_title FROM salary_survey WHERE job_title IS NOT NULL)
"""


def replace_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education spellings normalised to one form per level."""
    s = _survey(spark, base_dir)
    return s.select(
        "resp_id", "education", K.normalise_text("education", EDUCATION_SYNONYMS).alias("education_clean")
    )


REPLACE_VALUES_SQL = """
WITH t AS (SELECT resp_id, education, lower(regexp_replace(education, '^\\s+|\\s+$', '', 'g')) AS e
           FROM salary_survey)
SELECT resp_id, education, CASE e WHEN 'master''s degree' THEN 'master''s'
  WHEN 'bachelor''s degree' THEN 'bachelor''s' ELSE e END AS education_clean
FROM t
"""


def impute_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric answers filled with the mean, text answers with the mode."""
    s = _survey(spark, base_dir)
    fills = K.fill_values(
        s, means=["age", "years_experience", "salary"], modes=["gender", "education", "job_title"]
    )
    return K.impute(s, fills)


IMPUTE_SURVEY_SQL = """
WITH m AS (SELECT avg(age) a, avg(years_experience) y, avg(salary) s FROM salary_survey),
g AS (SELECT gender v FROM salary_survey WHERE gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
e AS (SELECT education v FROM salary_survey WHERE education IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
j AS (SELECT job_title v FROM salary_survey WHERE job_title IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT resp_id, coalesce(age, m.a) AS age, coalesce(gender, (SELECT v FROM g)) AS gender,
  coalesce(education, (SELECT v FROM e)) AS education, coalesce(job_title, (SELECT v FROM j)) AS job_title,
  coalesce(years_experience, m.y) AS years_experience, coalesce(salary, m.s) AS salary
FROM salary_survey, m
"""


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL values per survey column and the distinct job titles."""
    s = _survey(spark, base_dir)
    cols = [c for c in s.columns if c != "resp_id"]
    return Pr.distinct_counts(s, cols, list_col="job_title")


DISTINCT_VALUES_SQL = """
SELECT * FROM (
  SELECT 'age' AS column_name, count(DISTINCT age) AS n_distinct, NULL::VARCHAR[] AS examples FROM salary_survey
  UNION ALL SELECT 'gender', count(DISTINCT gender), NULL FROM salary_survey
  UNION ALL SELECT 'education', count(DISTINCT education), NULL FROM salary_survey
  UNION ALL SELECT 'job_title', count(DISTINCT job_title),
    (SELECT list(DISTINCT job_title ORDER BY job_title) FROM salary_survey WHERE job_title IS NOT NULL)
    FROM salary_survey
  UNION ALL SELECT 'years_experience', count(DISTINCT years_experience), NULL FROM salary_survey
  UNION ALL SELECT 'salary', count(DISTINCT salary), NULL FROM salary_survey
)
"""
