"""Run settings: the clock, event and campaign names, window lengths, tuning knobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

UTC = timezone.utc


@dataclass(frozen=True)
class Settings:
    """Frozen parameters of one pipeline run.

    ``as_of`` is the single clock of the run: it stamps bronze loads and bounds
    plausible event times.  Everything else names the business rules of the
    lifecycle metrics, so a team can change them without touching the plans.
    """

    as_of: datetime = datetime(2024, 6, 1, tzinfo=UTC)
    # Events at or before this instant are clock faults.
    time_floor: datetime = datetime(2010, 1, 1, tzinfo=UTC)
    activation_event: str = "complete_quiz"
    trial_event: str = "start_trial"
    # Retention window (lo, hi] and depth window [0, depth], in hours after signup.
    retention_after_hours: int = 24
    retention_until_hours: int = 168
    depth_hours: int = 48
    # Campaigns with an any-touch flag in silver_campaign_touches.
    campaigns: tuple[str, ...] = ("new_user", "retargeting", "promo_q3", "summer_sale")
    # The experiment's trial campaign.
    trial_campaign: str = "promo_q3"
    # Canonical QuickStart flag and the raw names that mean it (exact text).
    quickstart_flag: str = "quickstart"
    quickstart_aliases: tuple[str, ...] = ("qs_v1", "quickstart_v1")
    # Tuning: a per-user side with at most this many rows is broadcast.
    broadcast_max_rows: int = 1_000_000
    # Tuning: a join key with at least this many fact rows is split across tasks.
    skew_split_rows: int = 1_000_000

    # Parts of the stored tables that are kept by user.
    user_buckets: int = 32

    @property
    def as_of_micros(self) -> int:
        return to_micros(self.as_of)

    @property
    def time_floor_micros(self) -> int:
        return to_micros(self.time_floor)


def to_micros(moment: datetime) -> int:
    """Microseconds since the epoch; a naive datetime is read as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    delta = moment - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


# Spark conf keys that override the tuning knobs and the run clock.
CONF_KEYS = {
    "broadcast_max_rows": "cohortlake.broadcast.maxRows",
    "skew_split_rows": "cohortlake.skew.splitRows",
}
AS_OF_CONF = "cohortlake.asOf"


def settings_from_conf(spark, base: Settings | None = None) -> Settings:
    """``Settings`` with tuning knobs and the run clock taken from the session's conf where set.

    Broadcast and skew limits depend on executor memory and cluster size, so
    operators set them per cluster (``cohortlake.broadcast.maxRows``,
    ``cohortlake.skew.splitRows``); the run clock
    ``cohortlake.asOf`` is an ISO instant, read as UTC when it has no offset.
    """
    base = base or Settings()
    changes = {}
    for name, key in CONF_KEYS.items():
        value = spark.conf.get(key, None)
        if value:
            changes[name] = int(value)
    as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of:
        moment = datetime.fromisoformat(as_of)
        changes["as_of"] = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return replace(base, **changes) if changes else base
