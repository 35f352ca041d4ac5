"""Education levels of survey answers, predicted from age, experience and salary."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clean as K
from kestrel.operators.transforms import StandardScaler
from kestrel.plans.survey import EDUCATION_SYNONYMS
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table

FEATURES = ["age", "years_experience", "salary"]


def quality(scored: DataFrame) -> DataFrame:
    """Accuracy, macro F1 over all levels that occur or are predicted, and mean log loss."""
    pairs = F.explode(F.array(F.struct(F.col("level").alias("name"), F.lit(1).alias("real"), F.lit(0).alias("guess")),
                              F.struct(F.col("predicted").alias("name"), F.lit(0).alias("real"), F.lit(1).alias("guess"))))
    hit = (F.col("level") == F.col("predicted")).cast("int")
    levels = scored.select(hit.alias("hit"), pairs.alias("p")).groupBy("p.name").agg((F.sum("hit") / F.sum(F.col("p.real") + F.col("p.guess"))).alias("f1"))
    totals = scored.agg(F.avg(hit).alias("accuracy"), F.avg("loss").alias("log_loss"))
    return totals.crossJoin(levels.agg(F.avg("f1").alias("macro_f1"))).select("accuracy", "macro_f1", "log_loss")


def education_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A multinomial model of the education level, tested on a fifth of the
    answers and applied to those that leave the level out.  Its quality on the
    test answers is written as a table."""
    survey = read_table(spark, base_dir, "salary_survey")
    level = K.normalise_text("education", EDUCATION_SYNONYMS)
    part = F.when(F.col("level").isNull(), "fill").when(F.pmod("resp_id", F.lit(5)) == 0, "test").otherwise("train")
    rows = survey.select("resp_id", level.alias("level"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in FEATURES]).withColumn("part", part)
    train = rows.where("part = 'train'")
    means = train.agg(*[F.avg(c).alias(c) for c in FEATURES]).first().asDict()
    rows = rows.fillna({c: m for c, m in means.items() if m is not None})
    scaler = StandardScaler(FEATURES).fit(rows.where("part = 'train'"))
    # levels are the distinct values of a code column, a handful of names
    names = [r.level for r in train.select("level").distinct().orderBy("level").collect()]
    classes = F.array(*[F.lit(name) for name in names])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(scaler.apply(rows))
    train = rows.where("part = 'train'").select("x", (F.array_position(classes, F.col("level")) - 1).cast("double").alias("y")).cache()
    # the penalty is half the sum of squares against the sum, not the mean, of the losses
    fit = LogisticRegression(
        featuresCol="x", labelCol="y", family="multinomial", regParam=1 / train.count(), standardization=False, maxIter=1000, tol=1e-12, probabilityCol="p", predictionCol="at"
    ).fit(train)
    train.unpersist()
    own = F.array_position(classes, F.col("level")).cast("int")
    chance = F.coalesce(F.try_element_at("p", F.nullif(own, F.lit(0))), F.lit(0.0))
    scored = fit.transform(rows).withColumn("p", vector_to_array("p")).select(
        "resp_id",
        "part",
        "level",
        F.element_at(classes, F.col("at").cast("int") + 1).alias("predicted"),
        F.array_max("p").alias("probability"),
        F.when(F.col("level").isNotNull(), -F.log(F.greatest(chance, F.lit(1e-15)))).alias("loss"),
    )
    out = run_dir(spark, "education_model")
    scored = write_table(scored, f"{out}/answers")
    write_table(quality(scored.where("part = 'test'")), f"{out}/quality")
    return scored
