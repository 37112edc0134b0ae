"""Stored pipeline runs: full refresh, silver refresh, and incremental merges.

Each layer table is written as a new published version (see
``sources.store``) and the next layer reads the *written* table back, which
cuts the lineage between layers and lets a rerun after a failure restart from
any point: every table is a deterministic function of the raw inputs and the
run clock, so a restarted run publishes the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.config import Settings, settings_from_conf
from cohortlake.lake import Lake
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans import profiling, silver
from cohortlake.session import checkpoint_dir, use_utc
from cohortlake.sources.raw import RAW_COLUMNS
from cohortlake.sources.store import TableStore

BRONZE_TABLES = (
    ("bronze_users", "raw_users"),
    ("bronze_events", "raw_events"),
    ("bronze_marketing_clicks", "raw_marketing_clicks"),
    ("bronze_subscriptions", "raw_subscriptions"),
    ("bronze_feature_flags", "raw_feature_flags"),
)


class StoredLake(Lake):
    """A ``Lake`` whose layer tables are written to a store and read back from it."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, settings: Settings | None = None):
        super().__init__(spark, raw, settings)
        self.store = store
        self.written: list[str] = []

    def put(self, name: str, df: DataFrame) -> DataFrame:
        self.store.replace(name, df)
        self.written.append(name)
        return self.store.read(name)


def put_all(lake: "StoredLake", tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables of one dependency level concurrently.

    Spark schedules jobs submitted from several threads side by side, so small
    tables no longer wait for each other and large ones keep the cluster busy
    while another job's stragglers finish.  Each table is still published on
    its own, only after its own job commits.
    """
    with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
        futures = {name: pool.submit(lake.store.replace, name, df) for name, df in tables.items()}
        for future in futures.values():
            future.result()
    lake.written.extend(tables)
    return {name: lake.store.read(name) for name in tables}


def build_bronze_and_silver(lake: StoredLake, cleaning: silver.Cleaning = silver.STRICT) -> StoredLake:
    """Write the five bronze and seven silver tables in dependency order.

    Levels: bronze; clicks, events and flags; users, campaign touches and
    QuickStart exposure (users read the written clicks); subscriptions (they
    read the written users).  Tables within a level are written concurrently.
    """
    s = lake.settings
    bronze = put_all(lake, {name: lake.bronze(raw) for name, raw in BRONZE_TABLES})
    level2 = put_all(lake, {
        "silver_marketing_clicks": silver.silver_marketing_clicks(bronze["bronze_marketing_clicks"], cleaning),
        "silver_events": silver.silver_events(
            bronze["bronze_events"], s, cleaning.event_time, cleaning.event_type
        ),
        "silver_feature_flags": silver.silver_feature_flags(bronze["bronze_feature_flags"], s, cleaning),
    })
    clicks, flags = level2["silver_marketing_clicks"], level2["silver_feature_flags"]
    valid = silver.valid_users(bronze["bronze_users"], cleaning)
    earliest = silver.earliest_prior_click(valid, clicks, lake.policy("raw_users"))
    attributed = silver.attribute_source(valid, earliest, lake.policy("raw_users", "raw_marketing_clicks"), cleaning)
    level3 = put_all(lake, {
        "silver_users": silver.silver_users(attributed),
        "silver_campaign_touches": silver.silver_campaign_touches(clicks, s),
        "silver_quickstart_exposure": silver.silver_quickstart_exposure(flags, s),
    })
    level4 = put_all(lake, {
        "silver_subscriptions": silver.silver_subscriptions(
            bronze["bronze_subscriptions"], level3["silver_users"], lake.policy("raw_users")
        ),
    })
    # The memoised layer properties now point at the written tables.
    for level in (level2, level3, level4):
        lake.__dict__.update(level)
    return lake


def build_gold(lake: StoredLake) -> DataFrame:
    return lake.put("gold_user_metrics", lake.gold_user_metrics)


def full_refresh(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, settings: Settings | None = None) -> DataFrame:
    """Rebuild every bronze, silver and gold table and return gold as written."""
    lake = build_bronze_and_silver(StoredLake(spark, raw, store, settings))
    return build_gold(lake)


def documented_refresh(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, settings: Settings | None = None) -> DataFrame:
    """Rebuild every table with tolerant cleaning; times read as NULL go to the table ``unread_times``."""
    lake = StoredLake(spark, raw, store, settings)
    lake.put("unread_times", profiling.unread_times(raw))
    return build_gold(build_bronze_and_silver(lake, silver.TOLERANT))


def silver_refresh(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, settings: Settings | None = None) -> DataFrame:
    """Rebuild bronze and silver; one row per written table with its row count."""
    lake = build_bronze_and_silver(StoredLake(spark, raw, store, settings))
    counts = None
    for name in lake.written:
        one = store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


# -- erasure and expiry -------------------------------------------------------
LAYER_TABLES = (
    *(name for name, _ in BRONZE_TABLES), "silver_marketing_clicks", "silver_events", "silver_feature_flags", "silver_users",
    "silver_campaign_touches", "silver_quickstart_exposure", "silver_subscriptions", "gold_user_metrics",
)


#: A list of hashed ids may have so many times the rows of other broadcast tables, which are wider.
HASHED_IDS = 4


def split_by_user(table: DataFrame, ids: DataFrame, policy: JoinPolicy) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` without the given users, and the user_id of all other rows.

    If the list is too long to broadcast as text, its hashes are broadcast.  Rows whose user has no such hash stay
    where they are, and only the others meet the list itself.
    """
    spread = [c for c in table.columns if c != "user_id"]
    sure, open_rows = None, table
    if not policy.broadcastable and policy.dims_rows_bound <= HASHED_IDS * policy.broadcast_max_rows:
        hashes = F.broadcast(ids.select(F.xxhash64("user_id").alias("_hash")).distinct())
        hashed = table.withColumn("_hash", F.xxhash64("user_id"))
        sure = hashed.join(hashes, "_hash", "left_anti").select(*table.columns)
        open_rows = hashed.join(hashes, "_hash", "left_semi").select(*table.columns)
    kept = keyed_join(open_rows, ids, "user_id", "left_anti", policy, spread).select(*table.columns)
    gone = keyed_join(open_rows.select("user_id"), ids, "user_id", "left_semi", policy, ["user_id"])
    return kept if sure is None else sure.unionByName(kept), gone


def erase_users(store: TableStore, user_ids: DataFrame, settings: Settings, tables: tuple[str, ...] = LAYER_TABLES) -> DataFrame:
    """Remove all rows of the given users (column ``user_id``, exact text) from the stored tables and their old versions.

    Every value of a user in silver and gold follows from rows of that user alone, so what is left equals
    tables built without them.  Returns rows before, erased and left for each table.  Erasing again
    changes nothing, so a run that stopped is simply started again.  If a version from another run
    or one being read remains, an error names it, since the users could still be read there.
    """
    checkpoint_dir(store.spark)
    ids = user_ids.where(F.col("user_id").isNotNull()).select("user_id").distinct().checkpoint()
    policy = JoinPolicy(ids.count(), settings.broadcast_max_rows, settings.skew_split_rows)
    report, remaining = [], []
    for name in tables:
        table = store.read(name)
        before = table.count()
        kept, gone = split_by_user(table, ids, policy)
        if gone.isEmpty():
            left = before
        else:
            store.rewrite(name, kept)
            left = store.read(name).count()
        report.append((name, before, before - left, left))
        remaining += [f"{name}/{version} ({fate})" for version, fate in store.expire(name, 0).items() if fate not in ("current", "removed")]
    if remaining:
        raise RuntimeError(f"erased users can still be read in old versions: {', '.join(remaining)}")
    return store.spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_left long")


def expire_versions(store: TableStore, seconds: float, tables: tuple[str, ...] = LAYER_TABLES) -> DataFrame:
    """Remove old versions of the stored tables (see ``TableStore.expire``); one row per version with what became of it."""
    fates = [(name, version, fate) for name in tables for version, fate in store.expire(name, seconds).items()]
    return store.spark.createDataFrame(fates, "table_name string, version string, fate string")


# -- incremental merges -------------------------------------------------------
SILVER_EVENTS = "silver_events"
BUCKET = "user_bucket"


def merge_silver_events_into(store: TableStore, new_raw_events: DataFrame, settings: Settings) -> list[date]:
    """Upsert a batch of raw events into the stored silver events; returns the dates it touched.

    New keys are inserted; for an existing key the smaller event_id stays.  The table is kept in
    parts, one for each event date.  An event's date follows from its key, so only the dates of the
    batch are read, deduplicated again and written; the new version is published at once.
    Merging a batch again changes nothing, and any split of the raw rows ends at the same table.
    A table that was written as a whole is put into parts first, once.
    """
    use_utc(store.spark)
    if store.exists(SILVER_EVENTS) and not store.in_parts(SILVER_EVENTS):
        store.replace_parts(SILVER_EVENTS, store.read(SILVER_EVENTS), "event_date", whole=True)
    batch = silver.plausible(silver.parsed_events(new_raw_events.select(*RAW_COLUMNS["raw_events"])), settings)
    # At most one row for each date between the time floor and the run clock.
    dates = [r[0] for r in batch.select(F.to_date("event_ts")).distinct().collect()]
    if dates and store.exists(SILVER_EVENTS):
        batch = store.read_parts(SILVER_EVENTS, dates).select(*batch.columns).unionByName(batch)
    if dates or not store.exists(SILVER_EVENTS):
        # Old and new rows are deduplicated together, so each is shuffled for it once.
        store.replace_parts(SILVER_EVENTS, silver.deduplicate_events(batch), "event_date", dates)
    return dates


def user_bucket(settings: Settings) -> Column:
    """The part that holds a user's rows in tables that are kept by user."""
    return F.pmod(F.xxhash64("user_id"), F.lit(settings.user_buckets)).cast("int")


def touched_user_ids(batches: dict[str, DataFrame]) -> DataFrame:
    """Every user_id text named by a row of any new batch (exact text, NULL excluded)."""
    ids = None
    for df in batches.values():
        part = df.select("user_id").where(F.col("user_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def upsert_gold(
    spark: SparkSession,
    current_gold: DataFrame | None,
    all_raw: dict[str, DataFrame],
    new_batches: dict[str, DataFrame],
    settings: Settings | None = None,
    touched_bound: int | None = None,
) -> DataFrame:
    """Gold after replacing the rows of every user id touched by the new batches.

    Every gold metric depends only on rows that carry the same user_id, so
    the touched ids are recomputed from their own rows of all input received
    so far (``all_raw`` already includes the batches), and every other gold row
    is kept as it was.
    """
    touched = touched_user_ids(new_batches)
    policy = JoinPolicy(touched_bound, (settings or Settings()).broadcast_max_rows)
    # Gold has the users of raw_users alone, so the other inputs need no shuffle of their own to drop the rest.
    restricted = {
        name: keyed_join(df, touched, "user_id", "left_semi", policy, spread=list(RAW_COLUMNS[name]))
        if policy.broadcastable or name == "raw_users" else df
        for name, df in all_raw.items()
    }
    bounds = {name: df.count() for name, df in all_raw.items()}
    fresh = Lake(spark, restricted, settings, row_bounds=bounds).gold_user_metrics
    if current_gold is None:
        return fresh
    kept = keyed_join(current_gold, touched, "user_id", "left_anti", policy, spread=["signup_at", "exposure_group"])
    return kept.unionByName(fresh)


def merge_gold_batch(
    store: TableStore, new_batches: dict[str, DataFrame], batch_id: str, settings: Settings | None = None
) -> DataFrame:
    """Add a batch of raw rows to the stored gold table and return gold as it then is.

    The store keeps the rows received so far (tables ``received_*``) and gold in buckets of users, so
    only the buckets of the batch's users are read and written.  A batch that is applied again under
    its ``batch_id``, for instance after a run was stopped midway, takes the place of the first one.
    """
    spark, gold = store.spark, "gold_user_metrics"
    use_utc(spark)
    settings = settings or settings_from_conf(spark)
    named = {name: df.where(F.col("user_id").isNotNull()).withColumn(BUCKET, user_bucket(settings)) for name, df in new_batches.items()}
    for name, df in named.items():
        store.replace_parts(f"received_{name}", df, BUCKET, range(settings.user_buckets), batch_id)
    buckets = sorted({r[0] for df in named.values() for r in df.select(BUCKET).distinct().collect()})
    if store.exists(gold) and not buckets:
        return store.read(gold).drop(BUCKET)
    received = {name: store.read_parts(f"received_{name}", buckets).drop(BUCKET) for name in RAW_COLUMNS}
    current = store.read_parts(gold, buckets).drop(BUCKET) if store.exists(gold) else None
    bound = sum(df.count() for df in named.values())
    merged = upsert_gold(spark, current, received, named, settings, bound)
    store.replace_parts(gold, merged.withColumn(BUCKET, user_bucket(settings)), BUCKET, buckets)
    return store.read(gold).drop(BUCKET)
