"""Structured Streaming jobs over model answers as they arrive.

Both jobs read a folder of Parquet files as a file stream, keep their
progress in a checkpoint folder, and write to a Parquet sink table, so a
restart resumes where the last committed micro-batch ended: nothing is lost
and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.plans.sqlgen import sanitize_sql_text, tokens_per_second, validation_error
from filmgrid.sources.warehouse import Warehouse


def read_responses_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """Model answers as a stream of new files in ``source_dir``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False).parquet(source_dir))


def validated_responses(stream: DataFrame) -> DataFrame:
    """Each distinct response once, with its cleaned SQL and lint result.

    Deduplication by ``response_id`` keeps every id seen in the state store,
    so a repeated delivery is dropped however late it comes.
    """
    rows = stream.where(F.col("content").isNotNull()).dropDuplicates(["response_id"])
    sql = sanitize_sql_text("content")
    return rows.select("response_id", "created_at", sql.alias("sql")).withColumn(
        "error", validation_error("sql")).withColumn("is_valid", F.col("error").isNull())


def stream_validate_responses(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                              schema, available_now: bool = True) -> DataFrame:
    """Runs (or resumes) the validation stream into an append-only Parquet sink; returns the sink."""
    out = validated_responses(read_responses_stream(spark, source_dir, schema))
    writer = out.writeStream.format("parquet").option("path", sink_dir).option(
        "checkpointLocation", checkpoint_dir).outputMode("append")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(sink_dir)


def utc_day(c: str):
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def daily_stats(stream: DataFrame) -> DataFrame:
    """Per model, prompt version and UTC day: responses, failures, rejections and mean speed.

    Without a watermark every day stays open, so a late row still updates
    its own day.
    """
    rows = stream.dropDuplicates(["response_id"]).select(
        "model", "version", utc_day("created_at").alias("day"), "response_id", "request_error",
        F.when(F.col("content").isNotNull(), validation_error(sanitize_sql_text("content"))).alias("lint"),
        tokens_per_second().alias("tokens_per_second"))
    return rows.groupBy("model", "version", "day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("request_error").isNotNull()).alias("failed_requests"),
        F.count_if(F.col("lint").isNotNull()).alias("rejected"),
        F.avg(F.when(F.col("request_error").isNull(), F.col("tokens_per_second"))).alias("avg_tokens_per_second"))


def stream_model_daily_stats(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                             schema, available_now: bool = True) -> DataFrame:
    """Keeps a per-day statistics table current as answers stream in; returns the table.

    The table is ``reports/model_daily_stats`` of the warehouse in ``sink_dir``. Each
    micro-batch emits the complete current result as a new version of it, so readers
    always find a whole table, and replaying a batch after a failure gives the same rows.
    """
    warehouse = Warehouse(spark, sink_dir)
    stats = daily_stats(read_responses_stream(spark, source_dir, schema))

    def replace(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace(batch, "reports", "model_daily_stats")

    query = stats.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(
        replace)
    query = (query.trigger(availableNow=True) if available_now else query).start()
    if available_now:
        query.awaitTermination()
    return warehouse.read("reports", "model_daily_stats").select(
        "model", F.col("version").cast("int"), "day", "responses", "failed_requests", "rejected",
        "avg_tokens_per_second")
