"""Streaming request scoring.

Raw requests are read as a stream with the declared schema.  Every
micro-batch re-reads the model artifacts and threshold policies (current
lookup tables), so a policy published between micro-batches applies to
later requests, and scores logistic and linear requests with the same
validators as the batch jobs.  Scored rows and quarantined rows are written
into folders named by the batch id: a replayed batch overwrites its own
output, so each request appears exactly once after stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import scoring as S
from kestrel.sources.tables import SCHEMAS, read_table

OUTPUT_SCHEMA = (
    "request_id bigint, received_ts timestamp, endpoint string, reason string, probability double, "
    "label int, prediction double, model_version string, policy_version string"
)


def score_batch(
    requests: DataFrame, artifacts: DataFrame, policies: DataFrame, logistic_version: str = "1.1", linear_version: str = "1.0"
) -> DataFrame:
    """Score one batch of raw requests of both endpoints."""
    log_model = S.load_model(artifacts, "logistic", logistic_version, require_valid=False)
    lin_model = S.load_model(artifacts, "linear", linear_version, require_valid=True)
    lg = S.score_logistic_requests(requests.where(F.col("endpoint") == "logistic"), log_model, policies).select(
        "request_id", "received_ts", F.lit("logistic").alias("endpoint"), "reason", "probability", "label",
        F.lit(None).cast("double").alias("prediction"), "model_version", "policy_version",
    )
    ln = S.score_linear_requests(requests.where(F.col("endpoint") == "linear"), lin_model).select(
        "request_id", "received_ts", F.lit("linear").alias("endpoint"), "reason",
        F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("label"), "prediction",
        "model_version", F.lit(None).cast("string").alias("policy_version"),
    )
    return lg.unionByName(ln)


def start_request_scoring(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate and score the request stream; results and quarantine sinks."""
    stream = (
        spark.readStream.schema(SCHEMAS["score_requests"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        scored = score_batch(batch, read_table(s, tables_dir, "model_artifacts"), read_table(s, tables_dir, "threshold_policies"))
        scored = scored.withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
        scored.where(F.col("reason").isNull()).write.mode("overwrite").parquet(f"{out_dir}/results/batch_id={batch_id}")
        scored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        scored.unpersist()

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """All scored and quarantined requests written so far."""
    schema = OUTPUT_SCHEMA + ", batch_id long"
    res = spark.read.schema(schema).parquet(f"{out_dir}/results")
    qua = spark.read.schema(schema).parquet(f"{out_dir}/quarantine")
    cols = [c.split(" ")[0] for c in OUTPUT_SCHEMA.split(", ")]
    return res.unionByName(qua).select(*cols)
