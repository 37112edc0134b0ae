"""Structured Streaming jobs over raw event files.

All jobs read a folder of raw event files with the declared all-text schema,
keep their progress in a checkpoint folder, and run until the files present
are processed (``availableNow``), so a stopped job resumes where it stopped.

Exactly-once output:

* ``ingest_event_files`` appends to a Parquet file sink, whose commit log
  makes each micro-batch visible exactly once.
* The other jobs write through ``foreachBatch`` with idempotent merges into
  published tables: the silver upsert keeps the smallest event_id per key (a
  replayed batch changes nothing), count tables recount the windows a batch
  touched, and first activations keep a per-user minimum.

Lateness: no job drops a row for arriving late.  Deduplication state is the
published silver table itself, which keeps every key for as long as the table
exists (far beyond the feed's few days of lateness), and plausibility bounds
come from the run clock, never from the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.config import Settings, settings_from_conf
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans import silver
from cohortlake.plans.refresh import BUCKET, merge_silver_events_into, user_bucket
from cohortlake.session import use_utc
from cohortlake.sources.raw import text_schema
from cohortlake.sources.store import TableStore

def read_event_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(text_schema("raw_events")).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_event_files(
    spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append raw event files to the bronze events table, stamped per micro-batch."""
    stream = read_event_stream(spark, source_dir, max_files=max_files).withColumn(
        "ingested_at", F.current_timestamp()
    )
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").option("path", target_dir))
    return spark.read.parquet(target_dir)


def stream_silver_events(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    settings: Settings | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain silver events from the raw event stream, one idempotent upsert per micro-batch.

    The table itself is the deduplication state, which is exact for any lateness.
    """
    use_utc(spark)
    settings = settings or settings_from_conf(spark)
    raw = read_event_stream(spark, source_dir, max_files=max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_silver_events_into(store, batch, settings)

    _run(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return store.read("silver_events")


def stream_hourly_event_counts(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    settings: Settings | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Silver events per UTC hour and event type, kept current as the stream arrives.

    Each micro-batch is merged into silver events; then the dates that it touched, and no
    others, are counted again, so a row arriving days late updates its own hour.  Both
    steps are idempotent, so a replayed batch leaves the same tables.
    """
    use_utc(spark)
    settings = settings or settings_from_conf(spark)
    raw = read_event_stream(spark, source_dir, max_files=max_files)
    counts = "hourly_event_counts"

    def update(batch: DataFrame, batch_id: int) -> None:
        dates = merge_silver_events_into(store, batch, settings)
        hours = store.read_parts("silver_events", dates).groupBy(
            "event_date", F.date_trunc("hour", "event_ts").alias("window_start"), "event_type"
        ).agg(F.count(F.lit(1)).alias("events"))
        store.replace_parts(counts, hours, "event_date", dates)

    _run(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update))
    return store.read(counts).drop("event_date")


def stream_activation_counts(
    spark: SparkSession,
    source_dir: str,
    users: DataFrame,
    store: TableStore,
    checkpoint: str,
    settings: Settings | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Users newly activated per UTC day, from the event stream joined to the static user table.

    A table keeps each user's first qualifying quiz, in buckets of users.  Each batch lowers it
    where an earlier one arrives, which moves the user to the earlier day, and counts the days
    of the buckets that it touched again.  A replayed batch changes nothing.
    """
    use_utc(spark)
    settings = settings or settings_from_conf(spark)
    signups = (
        users.where(F.col("signup_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min("signup_at").alias("signup_at"))
    )
    raw = read_event_stream(spark, source_dir, max_files=max_files)
    policy = JoinPolicy(None, split_rows=settings.skew_split_rows)
    state, counts = "user_first_activation", "daily_activations"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cleaned = silver.plausible(silver.parsed_events(batch), settings)
        quizzes = cleaned.where(F.col("event_type") == F.lit(settings.activation_event)).select("user_id", "event_ts")
        firsts = keyed_join(quizzes, signups, "user_id", "inner", policy, spread=["event_ts"]).where(
            F.col("event_ts") >= F.col("signup_at")
        ).groupBy("user_id").agg(F.min("event_ts").alias("activated_at")).withColumn(BUCKET, user_bucket(settings))
        buckets = [r[0] for r in firsts.select(BUCKET).distinct().collect()]
        if store.exists(state):
            firsts = store.read_parts(state, buckets).unionByName(firsts)
        store.replace_parts(
            state, firsts.groupBy("user_id", BUCKET).agg(F.min("activated_at").alias("activated_at")), BUCKET, buckets
        )
        days = store.read_parts(state, buckets).groupBy(BUCKET, F.to_date("activated_at").alias("activation_date")).count()
        store.replace_parts(counts, days, BUCKET, buckets)

    _run(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return store.read(counts).groupBy("activation_date").agg(F.sum("count").alias("newly_activated_users"))
