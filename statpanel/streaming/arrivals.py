"""The feed while it runs: deliveries, failures and delay per dataset and hour of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.operators.requests import RETRY_STATUSES
from statpanel.session import path_exists

LOG_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def watch_arrivals(
    spark: SparkSession, source: str, responses: DataFrame, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Reads the log of deliveries below ``source`` as a stream until caught up; returns the hours so far.

    Each delivery is joined with its response, of which ``responses`` may hold
    copies; deliveries without one don't count. The stream's state has one row
    per dataset and hour, so it is kept for good, and a delivery counts however
    late it shows up in the log.

    Each batch writes the totals of the hours it touched into a folder of its
    own below ``root``. A batch that is run again after a failure writes the
    same folder anew, and readers take an hour's latest totals. Progress is
    kept in ``checkpoint``, from which a stopped run goes on.
    """
    facts = f"{root}/responses"
    if not path_exists(spark, facts):
        narrow = responses.select("response_id", "dataset", "status", "fetched_at").dropDuplicates(["response_id"])
        narrow.write.parquet(facts)
    known = spark.read.parquet(facts)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    failed = F.col("status").isNull() | F.col("status").isin(list(RETRY_STATUSES))
    delay = F.unix_micros("arrived_at") - F.unix_micros("fetched_at")
    totals = reader.parquet(source).join(known, "response_id").groupBy(
        "dataset", F.window("arrived_at", "1 hour").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_if(failed).alias("n_failed"),
        (F.avg(delay) / 1e6).alias("mean_delay_s"), (F.max(delay) / 1e6).alias("max_delay_s"),
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.withColumn("hour", F.col("hour.start")).write.mode("overwrite").parquet(f"{root}/hours/batch={number}")

    query = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return arrivals_by_hour(spark, root)


def arrivals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """``(dataset, hour, n_deliveries, n_failed, mean_delay_s, max_delay_s)`` as the stream left it below ``root``."""
    hours = spark.read.parquet(f"{root}/hours")
    facts = F.struct("batch", "n_deliveries", "n_failed", "mean_delay_s", "max_delay_s")
    return hours.groupBy("dataset", "hour").agg(F.max(facts).alias("f")).select("dataset", "hour", "f.*").drop("batch")
