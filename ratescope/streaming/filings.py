"""Structured Streaming jobs over filing lines as they land.

Lines arrive as Parquet files in a landing folder, in landing-time order. Every job keeps its
progress and operator state in a checkpoint folder, so a stopped job resumes where it left
off: the file source replays nothing it has committed, the file sink commits each micro-batch
exactly once, and state (seen line ids, running totals) is restored from the checkpoint.

A line may arrive years after its neighbours, so no line is dropped for being late. Re-landed copies
carry the same ``row_id`` and the same landing time: a batch's lines are compared with the stored
lines of the same landing months, and only new ones are added. Each batch writes files of its own,
so a batch that runs again after a failure replaces them instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratescope.operators.cleaning import clean_rows
from ratescope.operators.rates import rate_by_group
from ratescope.sources.tables import FILINGS_SCHEMA
from ratescope.streaming.upsert import table_exists

STREAM_CLEAN_COLUMNS: tuple[str, ...] = (
    "row_id", "fiscal_year", "employer", "state", "city", "naics_code",
    "total_approvals", "total_denials", "total_petitions", "approval_rate", "ingested_at",
)


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw filing lines from Parquet files dropped into ``landing_dir``."""
    reader = spark.readStream.schema(FILINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def add_new_lines(batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Clean a batch and store the lines that the table lacks; returns them as stored."""
    spark = batch.sparkSession
    lines = clean_rows(batch.dropDuplicates(["row_id"])).select(*STREAM_CLEAN_COLUMNS)
    lines = lines.withColumns({"landed": F.date_format("ingested_at", "yyyyMM").cast("int"), "batch": F.lit(batch_id)})
    if table_exists(spark, table_dir):
        months = [r["landed"] for r in lines.select("landed").distinct().collect()]  # one value per month
        stored = spark.read.parquet(table_dir).where(F.col("landed").isin(months) & (F.col("batch") != batch_id))
        lines = lines.join(stored.select("row_id"), "row_id", "left_anti")
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch", "landed").parquet(table_dir)
    # A batch without valid lines writes no file, so the columns are declared.
    return spark.read.schema(lines.schema).parquet(table_dir).where(F.col("batch") == batch_id)


def _run(lines: DataFrame, checkpoint_dir: str, publish) -> StreamingQuery:
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append cleaned lines to the clean table; processes what has landed, then stops.

    Run it again after more files land (or after a failure) and it resumes from the
    checkpoint: nothing is lost or written twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_new_lines(batch, batch_id, table_dir)

    return _run(read_landing(spark, landing_dir, max_files_per_trigger), checkpoint_dir, publish)


def run_state_rates_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-state petitions, approvals and rate current as lines land.

    The lines seen and each batch's totals are stored beside the checkpoint. After each batch the sum of
    the totals becomes a new version under ``table_dir``; :func:`read_state_rates` reads the newest.
    """
    seen, by_batch = f"{checkpoint_dir}-lines", f"{checkpoint_dir}-totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = add_new_lines(batch, batch_id, seen).groupBy("state").agg(
            F.sum("total_petitions").cast("bigint").alias("petitions"),
            F.sum("total_approvals").cast("bigint").alias("approvals"),
        )
        totals.write.mode("overwrite").parquet(f"{by_batch}/batch={batch_id}")
        (
            spark.read.schema("state string, petitions bigint, approvals bigint").parquet(by_batch)
            .groupBy("state")
            .agg(F.sum("petitions").alias("petitions"), F.sum("approvals").alias("approvals"))
            .withColumn("approval_rate", F.try_divide(F.col("approvals"), F.col("petitions")))
            .write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")
        )

    return _run(read_landing(spark, landing_dir, max_files_per_trigger), checkpoint_dir, publish)


def read_state_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of the per-state rates."""
    versions = spark.read.parquet(table_dir)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")


def landing_volume_stream(lines: DataFrame, lateness: str = "32 days") -> DataFrame:
    """Lines and petitions landed per calendar month, each month emitted once when closed.

    The event time is the month a line landed in. A month closes once a line arrives whose
    month starts more than ``lateness`` after it (with the default, January closes when the
    first March line arrives, so January lines may come up to a month late); later lines of a
    closed month are dropped as too late. Copies of a line are dropped while their month is open.
    """
    month = F.date_trunc("month", F.col("ingested_at"))
    cleaned = clean_rows(lines).withColumn("month", month)
    unique = cleaned.withWatermark("month", lateness).dropDuplicatesWithinWatermark(["row_id"])
    return unique.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("total_petitions").cast("bigint").alias("petitions"),
    )


def run_landing_volume_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "32 days",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each closed month's landed volume to a table."""
    query = (
        landing_volume_stream(read_landing(spark, landing_dir, max_files_per_trigger), lateness)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def state_rates(clean: DataFrame) -> DataFrame:
    """Batch equivalent of the running totals, for comparison."""
    return rate_by_group(clean, ["state"])
