"""Structured Streaming jobs over the daily fact feed.

The feed is read with ``readStream`` from the folder that receives ``daily_fact``
files.  Progress lives in a checkpoint folder below the shared folder, so a restarted
job resumes where it stopped.

All jobs use ``foreachBatch``: every micro-batch writes its rows or partial sums to
its own folder named by the batch id, with overwrite.  A batch that is replayed after
a failure overwrites the same folder, so rows are neither lost nor counted twice, and
no per-key state grows without bound in the state store.  The published result sums
the partials of all committed batches, which is also what makes it independent of
how rows were split into batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartshare.functions.expressions import EQUIVALENT_DECIMAL, load_deadline
from chartshare.operators.calendar import day_to_week
from chartshare.sources.tables import DAILY_FACT_SCHEMA, read_daily_stream

ITEM_WEEK_KEYS = ("item_type", "item_id", "country_code", "week_end_date", "metric_category")
DAILY_COLUMNS = ("item_type", "item_id", "country_code", "report_date", "metric_category", "quantity",
                 "equivalent_quantity", "loaded_at")


def _drain(stream: DataFrame, out_dir: str, write_batch) -> None:
    """Run ``stream`` from its saved progress below ``out_dir`` until the feed is drained."""
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class FeedStopped(RuntimeError):
    """Raised inside a stream that was told to stop after a number of batches."""


def _run_partials(stream: DataFrame, out_dir: str, summarise, max_batches: int | None = None, publish=None) -> None:
    """Drain ``stream``, writing ``summarise(batch)`` per batch id, then calling ``publish`` if given.

    With ``max_batches`` the run stops when the next batch begins, so a later run goes on with that one.
    """
    done = 0

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal done
        if done == max_batches:
            raise FeedStopped(f"stopped after {done} batch(es)")
        summarise(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}")
        if publish:
            publish(batch_id)
        done += 1

    try:
        _drain(stream, out_dir, write_batch)
    except StreamingQueryException as e:
        if FeedStopped.__name__ not in str(e):
            raise


def _partials(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/partials")


def weekly_item_totals(spark: SparkSession, root: str, calendar: DataFrame, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly totals per item, country, week and metric, maintained from the feed.

    ``quantity`` and ``rows`` are sums and counts; ``equivalent_quantity`` ignores
    NULLs and is NULL only when every value is.  Rows outside the calendar drop out.
    """
    weeks = F.broadcast(day_to_week(calendar).select("report_date", "week_end_date"))

    def summarise(batch: DataFrame) -> DataFrame:
        return batch.join(weeks, "report_date").groupBy(*ITEM_WEEK_KEYS).agg(
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("equivalent_quantity").cast(EQUIVALENT_DECIMAL)).alias("equivalent_quantity"),
            F.count(F.lit(1)).alias("rows"),
        )

    _run_partials(read_daily_stream(spark, root, max_files_per_trigger), out_dir, summarise)
    return _partials(spark, out_dir).groupBy(*ITEM_WEEK_KEYS).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("equivalent_quantity").cast("double").alias("equivalent_quantity"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


CLOSED_WEEKS = "item_type string, item_id bigint, units double, late_rows bigint, batch_id bigint, week_end_date date"


def published_weeks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The weeks that ``closed_week_totals`` has published so far, also while its stream runs.

    ``batch_id`` is the batch after which a week was last written.
    """
    return spark.read.schema(CLOSED_WEEKS).parquet(f"{out_dir}/closed")


def closed_week_totals(spark: SparkSession, root: str, calendar: DataFrame, out_dir: str, lag_days: int = 2,
                       max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Weekly US equivalents per item, counting rows loaded before midnight of week end + 3 days.

    Later rows are late: they are not counted but reported in ``late_rows``.  A week is published
    in its own folder as soon as the feed has moved past its deadline, i.e. some loaded row is
    at least as late as the deadline, while the stream goes on.  It is written again only if a later
    file still has rows of it.  A key needs at least one counted row.
    """
    weeks = F.broadcast(day_to_week(calendar).select("report_date", "week_end_date"))
    keys = ("item_type", "item_id", "week_end_date")

    def summarise(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("country_code") == "US").join(weeks, "report_date")
        deadline = load_deadline("week_end_date", lag_days + 1)
        late = F.col("loaded_at") >= deadline
        per_key = rows.withColumn("_late", late).withColumn("deadline", deadline).groupBy(*keys, "deadline").agg(
            F.sum(F.when(~F.col("_late"), F.col("equivalent_quantity").cast(EQUIVALENT_DECIMAL))).alias("units"),
            F.count(F.when(~F.col("_late"), 1)).alias("counted"),
            F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        )
        # One progress row per batch (NULL keys): how far the feed's load times reach.
        progress = batch.agg(F.max("loaded_at").alias("deadline")).select(
            F.lit(None).cast("string").alias("item_type"), F.lit(None).cast("bigint").alias("item_id"),
            F.lit(None).cast("date").alias("week_end_date"), "deadline",
            F.lit(None).cast(EQUIVALENT_DECIMAL).alias("units"),
            F.lit(0).cast("bigint").alias("counted"), F.lit(0).cast("bigint").alias("late_rows"),
        )
        return per_key.unionByName(progress)

    def publish(batch_id: int) -> None:
        partials = _partials(spark, out_dir)
        feed = partials.where(F.col("item_type").isNull()).agg(F.max("deadline")).scalar()
        closed = partials.where(F.col("item_type").isNotNull() & (F.col("deadline") <= feed))
        # One row for each closed chart week: has this batch rows of it?
        touched = closed.groupBy("week_end_date").agg(F.max(F.col("batch_id") == batch_id).alias("now")).collect()
        known = {r[0] for r in published_weeks(spark, out_dir).select("week_end_date").distinct().collect()} if batch_id else set()
        due = [r["week_end_date"] for r in touched if r["now"] or r["week_end_date"] not in known]
        totals = closed.where(F.col("week_end_date").isin(due)).groupBy(*keys).agg(
            F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units"),
            F.sum("counted").alias("counted"),
            F.sum("late_rows").cast("bigint").alias("late_rows"),
        )
        totals.where(F.col("counted") > 0).drop("counted").withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint(
            "rebalance", "week_end_date"
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_end_date").parquet(f"{out_dir}/closed")

    _run_partials(read_daily_stream(spark, root, max_files_per_trigger), out_dir, summarise, max_batches, publish)
    return published_weeks(spark, out_dir).select(*keys, "units", "late_rows")


def dedupe_feed(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop exact repeated deliveries; every distinct row is kept once, however late its file.

    Repeats are identical in every column, load time included, so a row can only repeat
    one loaded on the same day.  The output is partitioned by batch and load date, and
    each batch is compared with the earlier batches' rows of the dates it contains.
    No state expires, and a replayed batch overwrites its own folder.
    """
    rows_dir = f"{out_dir}/rows"
    layout = f"{DAILY_FACT_SCHEMA}, batch_id bigint, load_date date"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*DAILY_COLUMNS).distinct().withColumn("load_date", F.to_date("loaded_at"))
        if batch_id > 0:
            # At most one value per calendar day.
            dates = [r[0] for r in batch.select(F.to_date("loaded_at")).distinct().collect()]
            on_dates = F.col("load_date").isNull() | F.col("load_date").isin([d for d in dates if d])
            earlier = spark.read.schema(layout).parquet(rows_dir).where((F.col("batch_id") < batch_id) & on_dates)
            same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in DAILY_COLUMNS])
            fresh = fresh.alias("n").join(earlier.alias("e"), same, "left_anti")
        # Few files per date; adaptive execution splits a date that is too large for one task.
        fresh.hint("rebalance", F.col("load_date")).write.mode("overwrite").partitionBy("load_date").parquet(
            f"{rows_dir}/batch_id={batch_id}"
        )

    _drain(read_daily_stream(spark, root, max_files_per_trigger), out_dir, write_batch)
    return spark.read.schema(layout).parquet(rows_dir).select(*DAILY_COLUMNS)


def top_recordings(spark: SparkSession, root: str, calendar: DataFrame, out_dir: str, top: int = 10,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Top recordings by US streams in each chart week (ties by smaller id).

    The rank is taken over the summed partials, after the feed is drained; Spark
    limits each week's rows before the final sort.
    """
    weeks = F.broadcast(day_to_week(calendar).select("report_date", "week_end_date"))

    def summarise(batch: DataFrame) -> DataFrame:
        rows = batch.where(
            (F.col("item_type") == "MR") & (F.col("metric_category") == "Streams") & (F.col("country_code") == "US")
        )
        return rows.join(weeks, "report_date").groupBy("week_end_date", "item_id").agg(
            F.sum("quantity").alias("streams")
        )

    _run_partials(read_daily_stream(spark, root, max_files_per_trigger), out_dir, summarise)
    totals = _partials(spark, out_dir).groupBy("week_end_date", "item_id").agg(
        F.sum("streams").cast("bigint").alias("streams")
    )
    rank = F.row_number().over(
        Window.partitionBy("week_end_date").orderBy(F.col("streams").desc(), F.col("item_id").asc())
    )
    return totals.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "week_end_date", F.col("rank").cast("int"), "item_id", "streams"
    )


def distributor_weeks(spark: SparkSession, root: str, calendar: DataFrame, owners: DataFrame, out_dir: str,
                      max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Weekly US album equivalents and deliveries per distributor, kept current from the feed.

    ``owners`` holds (item_type, item_id, owner_bu_id, percent_owned, distributor_bu_id).  An
    item's units go to the distributor of its largest owner, or to 'N/A'.  The stored
    partials are per item, so a change of ownership moves an item's whole history.
    """
    weeks = F.broadcast(day_to_week(calendar).select("report_date", "week_end_date"))
    keys = ("item_type", "item_id", "week_end_date")

    def summarise(batch: DataFrame) -> DataFrame:
        rows = batch.where((F.col("country_code") == "US") & F.col("item_type").isin("MR", "MP"))
        return rows.join(weeks, "report_date").groupBy(*keys).agg(
            F.sum(F.col("equivalent_quantity").cast(EQUIVALENT_DECIMAL)).alias("units"),
            F.count(F.lit(1)).alias("deliveries"),
        )

    _run_partials(read_daily_stream(spark, root, max_files_per_trigger), out_dir, summarise, max_batches)
    largest = owners.groupBy("item_type", "item_id").agg(
        F.min(F.struct((-F.col("percent_owned")).alias("k"), "owner_bu_id", "distributor_bu_id")).alias("owner")
    ).select("item_type", "item_id", F.col("owner.distributor_bu_id").alias("distributor_bu_id"))
    items = _partials(spark, out_dir).groupBy(*keys).agg(
        F.sum("units").alias("units"), F.sum("deliveries").alias("deliveries")
    )
    return items.join(largest, ["item_type", "item_id"], "left").groupBy(
        "week_end_date", F.coalesce("distributor_bu_id", F.lit("N/A")).alias("distributor_bu_id")
    ).agg(
        F.coalesce(F.sum("units").cast("double"), F.lit(0.0)).alias("album_equivalent"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
    )
