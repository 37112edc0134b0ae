"""The layered tables of one run, built lazily from the five raw inputs.

``Lake`` holds the raw DataFrames and the run's ``Settings`` and exposes every
bronze, silver and gold table as a memoised DataFrame, so a report that needs
silver users and gold reuses one plan for each (Spark also reuses identical
shuffles inside one query).  Apart from one count of the raw rows, which decides
what may be broadcast, nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.config import Settings, settings_from_conf
from cohortlake.operators.joins import JoinPolicy, hot_keys
from cohortlake.plans import bronze, gold, quality, silver
from cohortlake.session import checkpoint_dir, use_utc
from cohortlake.sources.raw import read_all_raw


class Lake:
    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        settings: Settings | None = None,
        row_bounds: dict[str, int] | None = None,
    ):
        use_utc(spark)
        self.spark = spark
        self.raw = raw
        self.settings = settings or Settings()
        if row_bounds is not None:
            # Known upper bounds of the raw row counts (for example of a superset).
            self.__dict__["raw_counts"] = dict(row_bounds)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None, fmt: str = "parquet"
    ) -> "Lake":
        """Read ``raw_users`` ... ``raw_feature_flags`` from ``folder``.

        Without explicit settings, tuning knobs and the run clock come from the
        session's conf where set (see ``config.settings_from_conf``).
        """
        use_utc(spark)
        return cls(spark, read_all_raw(spark, folder, fmt), settings or settings_from_conf(spark))

    # -- proven size bounds ---------------------------------------------------
    @cached_property
    def raw_counts(self) -> dict[str, int]:
        """Row counts of the raw inputs: cheap scans that read no columns.

        They bound every derived per-user table (a table keyed by user id
        cannot have more rows than the raw rows it came from), which decides
        whether a side may be broadcast.
        """
        parts = [df.select(F.lit(name).alias("table")) for name, df in self.raw.items()]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        counts = {row["table"]: row["count"] for row in union.groupBy("table").count().collect()}
        return {name: counts.get(name, 0) for name in self.raw}

    def policy(self, *raw_names: str) -> JoinPolicy:
        """Join policy for a per-user side derived from the named raw inputs."""
        s = self.settings
        bound = sum(self.raw_counts[n] for n in raw_names)
        return JoinPolicy(
            bound, s.broadcast_max_rows, s.skew_split_rows, hot=lambda: self.hot_user_ids
        )

    @cached_property
    def hot_user_ids(self) -> DataFrame:
        """Hot user ids, counted over the user_id columns of all raw inputs.

        A derived table never has more rows for a user than the raw rows that
        carry that id (times the id's user rows, for fan-out joins), so these
        counts bound every fact table joined on user_id.  Counting raw
        columns is a cheap scan, and it spares each join from computing its
        fact side twice.  The list is only used when a join is not broadcast.
        It is short and every such join needs it, so it is counted once and kept.
        """
        checkpoint_dir(self.spark)
        s = self.settings
        ids = None
        for df in self.raw.values():
            part = df.select("user_id")
            ids = part if ids is None else ids.unionByName(part)
        return hot_keys(ids, "user_id", s.skew_split_rows).checkpoint()

    # -- bronze ---------------------------------------------------------------
    def bronze(self, raw_name: str) -> DataFrame:
        return bronze.bronze_load(self.raw[raw_name], raw_name, self.settings.as_of_micros)

    @cached_property
    def bronze_users(self) -> DataFrame:
        return self.bronze("raw_users")

    @cached_property
    def bronze_events(self) -> DataFrame:
        return self.bronze("raw_events")

    @cached_property
    def bronze_marketing_clicks(self) -> DataFrame:
        return self.bronze("raw_marketing_clicks")

    @cached_property
    def bronze_subscriptions(self) -> DataFrame:
        return self.bronze("raw_subscriptions")

    @cached_property
    def bronze_feature_flags(self) -> DataFrame:
        return self.bronze("raw_feature_flags")

    # -- silver ---------------------------------------------------------------
    @cached_property
    def silver_marketing_clicks(self) -> DataFrame:
        return silver.silver_marketing_clicks(self.bronze_marketing_clicks)

    @cached_property
    def silver_events(self) -> DataFrame:
        return silver.silver_events(self.bronze_events, self.settings)

    @cached_property
    def event_groups(self) -> DataFrame:
        """Raw events as the audits count them, written once so that they are read once."""
        checkpoint_dir(self.spark)
        return quality.event_groups(self.bronze_events, self.settings).checkpoint()

    @cached_property
    def valid_users(self) -> DataFrame:
        return silver.valid_users(self.bronze_users)

    @cached_property
    def attributed_users(self) -> DataFrame:
        earliest = silver.earliest_prior_click(
            self.valid_users, self.silver_marketing_clicks, self.policy("raw_users")
        )
        return silver.attribute_source(
            self.valid_users, earliest, self.policy("raw_users", "raw_marketing_clicks")
        )

    @cached_property
    def source_attribution(self) -> DataFrame:
        return self.attributed_users.select("user_id", "utm_source", "utm_source_origin")

    @cached_property
    def silver_users(self) -> DataFrame:
        return silver.silver_users(self.attributed_users)

    @cached_property
    def silver_subscriptions(self) -> DataFrame:
        return silver.silver_subscriptions(
            self.bronze_subscriptions, self.silver_users, self.policy("raw_users")
        )

    @cached_property
    def silver_feature_flags(self) -> DataFrame:
        return silver.silver_feature_flags(self.bronze_feature_flags, self.settings)

    @cached_property
    def silver_quickstart_exposure(self) -> DataFrame:
        return silver.silver_quickstart_exposure(self.silver_feature_flags, self.settings)

    @cached_property
    def silver_campaign_touches(self) -> DataFrame:
        return silver.silver_campaign_touches(self.silver_marketing_clicks, self.settings)

    # -- gold -----------------------------------------------------------------
    @cached_property
    def event_metrics(self) -> DataFrame:
        return gold.event_metrics(
            self.silver_events, self.silver_users, self.settings, self.policy("raw_users")
        )

    @cached_property
    def paid_metrics(self) -> DataFrame:
        return gold.paid_metrics(self.silver_subscriptions)

    @cached_property
    def user_profile(self) -> DataFrame:
        return gold.user_profile(
            self.event_metrics,
            self.paid_metrics,
            self.silver_quickstart_exposure,
            self.silver_campaign_touches,
            self.settings,
        )

    @cached_property
    def exposure_profile(self) -> DataFrame:
        """Exposures alone, so that reports on them read neither events nor subscriptions."""
        return gold.user_profile(
            None, None, self.silver_quickstart_exposure, self.silver_campaign_touches, self.settings
        )

    @cached_property
    def profile_policy(self) -> JoinPolicy:
        return self.policy("raw_users", "raw_subscriptions", "raw_feature_flags", "raw_marketing_clicks")

    @cached_property
    def users_with_profile(self) -> DataFrame:
        return gold.with_profile(self.silver_users, self.user_profile, self.profile_policy)

    @cached_property
    def user_exposures(self) -> DataFrame:
        return gold.user_exposures(
            gold.with_profile(self.silver_users, self.exposure_profile, self.profile_policy), self.settings
        )

    @cached_property
    def per_user_metrics(self) -> DataFrame:
        return gold.per_user_metrics(self.silver_users, self.user_profile, self.profile_policy)

    @cached_property
    def per_user_behaviour(self) -> DataFrame:
        """Activation, trial, retention and depth per user id, from events alone."""
        return gold.per_user_side(
            self.silver_users, self.event_metrics, gold.behaviour_columns(), self.policy("raw_users")
        )

    @cached_property
    def per_user_payments(self) -> DataFrame:
        """Paid conversion per user id, from subscriptions alone."""
        return gold.per_user_side(
            self.silver_users, self.paid_metrics, gold.payment_columns(), self.policy("raw_subscriptions")
        )

    @cached_property
    def gold_user_metrics(self) -> DataFrame:
        return gold.gold_user_metrics(self.users_with_profile, self.settings)
