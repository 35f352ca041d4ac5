"""Salary prediction from the survey: impute, normalise education, group
job titles, one-hot encode, split, and fit least squares and ridge."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import keyword_category
from kestrel.operators import clean as K
from kestrel.operators import linear as L
from kestrel.operators import transforms as T
from kestrel.operators.splits import split_random
from kestrel.session import run_dir
from kestrel.sources.tables import read_table

NUMERIC = ["age", "years_experience"]
CATEGORICAL = ["gender", "education", "job_category"]
LABEL = "salary"
SEED = 42
# education spelling variant merged before encoding
EDUCATION_SYNONYMS = {"master's degree": "master's"}


def prepare_survey(survey: DataFrame) -> DataFrame:
    """Means for numeric NULLs, modes for text NULLs, normalised education
    and the job-title category."""
    fills = K.fill_values(
        survey, means=["age", "years_experience", "salary"], modes=["gender", "education", "job_title"]
    )
    s = K.impute(survey, fills)
    return s.select(
        "resp_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.col(LABEL).cast("double").alias(LABEL),
        "gender",
        K.normalise_text("education", EDUCATION_SYNONYMS).alias("education"),
        keyword_category(F.col("job_title")).alias("job_category"),
    )


def salary_regression(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> DataFrame:
    """Least squares and ridge on an 80/20 random split of the survey,
    reporting test R2 and RMSE per model; encoders and coefficients are
    saved."""
    rows = prepare_survey(read_table(spark, base_dir, "salary_survey"))
    rows = rows.withColumn("_split", split_random(rows, "resp_id", [0.8, 0.2], ["train", "test"], SEED))
    train = rows.where(F.col("_split") == "train")
    levels = {c: T.fit_levels(train, c) for c in CATEGORICAL}
    encoded = rows
    names = list(NUMERIC)
    for c in CATEGORICAL:
        encoded = T.one_hot_wide(encoded, c, levels[c], drop_first=True, prefix=f"{c}=")
        names += [f"{c}={v}" for v in levels[c][1:]]
    safe = {n: f"f{i}" for i, n in enumerate(names)}
    encoded = encoded.select("_split", LABEL, *[F.col(f"`{n}`").alias(safe[n]) for n in names]).cache()
    feats = [safe[n] for n in names]
    tr = encoded.where(F.col("_split") == "train")
    te = encoded.where(F.col("_split") == "test")
    m = L.moments(tr, [*feats, LABEL])
    fits = {"ols": L.ols_from_moments(m, feats, LABEL), "ridge": L.ridge_from_moments(m, feats, LABEL, alpha)}
    counts = encoded.agg(F.count_if(F.col("_split") == "train").alias("a"), F.count_if(F.col("_split") == "test").alias("b")).first()
    out = []
    for name, fit in fits.items():
        met = L.regression_metrics(te, LABEL, fit.predict(), p=len(feats)).first()
        out.append((name, int(counts["a"]), int(counts["b"]), met["r2"], met["rmse"]))
    spark.createDataFrame(
        [(json.dumps({"levels": levels, "features": names, "models": {k: {"coef": list(map(float, f.coef)), "intercept": f.intercept} for k, f in fits.items()}}),)],
        "artifact string",
    ).coalesce(1).write.mode("overwrite").json(f"{run_dir(spark, 'salary_model')}/model")
    encoded.unpersist()
    return spark.createDataFrame(out, "model string, n_train bigint, n_test bigint, test_r2 double, test_rmse double")
