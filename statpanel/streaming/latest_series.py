"""A stored table of each request's latest series, fed by batches or a stream.

Each batch of landed responses is decoded once and reduced to the latest
usable response of every request ``(dataset, area_code, code)`` in it. That is
stored as plain Parquet in a folder of the batch's own. Readers take each
request's latest response over all batches, so the table holds exactly the
points of that response: newer ones replace older ones with all their points,
and late ones change nothing. Batches may come in any order or twice, and one
that fails part-way is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions import envelopes as env
from statpanel.session import path_exists
from statpanel.sources import responses as R

BATCH_SCHEMA = (
    "dataset string, area_code string, code string, fetched_at timestamp, response_id long, "
    "points array<struct<pos:int,year:int,value:double>>"
)


def latest_of_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each request's latest usable response in the store at ``root``, in one aggregation."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], BATCH_SCHEMA)
    batches = spark.read.schema(BATCH_SCHEMA).option("recursiveFileLookup", "true").parquet(root)
    newest = F.max(F.struct("fetched_at", "response_id", "points")).alias("new")
    return batches.groupBy(*R.REQUEST).agg(newest).select(*R.REQUEST, "new.*")


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's points: one row per request and year, the year's values averaged."""
    return R.points_by_year(latest_of_batches(spark, root)).select(
        *R.REQUEST, "year", env.items_mean(F.col("items")).alias("value"), "response_id", "fetched_at"
    )


def upsert_latest_series(
    spark: SparkSession, root: str, responses: DataFrame, endpoints: DataFrame, batch: str | None = None
) -> DataFrame:
    """Adds a batch of landed responses to the store at ``root``; returns the store.

    A batch that is named takes the place of an earlier one of that name.
    """
    folder = f"{root}/batch-{uuid.uuid4().hex if batch is None else batch}"
    R.latest_responses(responses, endpoints).write.mode("overwrite").parquet(folder)
    return read_store(spark, root)


def merge_batches(spark: SparkSession, root: str, target: str) -> None:
    """Starts a new store at ``target`` with what the one at ``root`` holds now, in a single batch."""
    latest_of_batches(spark, root).write.parquet(f"{target}/batch-{uuid.uuid4().hex}")


def stream_latest_series(
    spark: SparkSession,
    source: str,
    endpoints: DataFrame,
    root: str,
    checkpoint: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the landed-response stream into the store until caught up; returns the store.

    Files under ``source`` (optionally those matching ``pattern``) are read
    as a stream with the declared schema, in arrival order. Each micro-batch
    is stored under its number. Progress is kept in ``checkpoint``; a stopped
    run restarted from it continues without loss, and a batch replayed after a
    failure replaces itself, so rows delivered twice count once.
    """
    reader = spark.readStream.schema(R.RESPONSE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def add(batch: DataFrame, number: int) -> None:
        R.latest_responses(batch, endpoints).write.mode("overwrite").parquet(f"{root}/batch-{number}")

    query = (
        reader.parquet(source).writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_store(spark, root)
