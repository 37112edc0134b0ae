"""Business label columns: country names, feature-flag names, exposure groups, funnel anomalies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlake.functions.text import col_of, normalize_lower, normalize_upper, trim_ws

# Country spellings (trimmed, upper-cased) and the name each one stands for.
COUNTRY_ALIASES: dict[str, tuple[str, ...]] = {
    "United States": ("U.S.", "US", "USA", "UNITED STATES"),
    "Canada": ("CANADA",),
    "Germany": ("GERMANY",),
    "France": ("FRANCE",),
    "United Kingdom": ("UK", "UNITED KINGDOM"),
}

def normalize_country(c: Column | str) -> Column:
    """Known spellings become one name; anything else is only trimmed (case kept)."""
    c = col_of(c)
    key = normalize_upper(c)
    out = None
    for name, spellings in COUNTRY_ALIASES.items():
        cond = key.isin(*spellings)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(trim_ws(c))


def canonical_flag(c: Column | str, aliases: tuple[str, ...], canonical: str) -> Column:
    """Exact raw aliases map to the canonical flag; other names are trimmed and lower-cased."""
    c = col_of(c)
    return F.when(c.isin(*aliases), F.lit(canonical)).otherwise(normalize_lower(c))


def exposure_group(quickstart: Column | str, campaign: Column | str) -> Column:
    """Mutually exclusive experiment groups from two 0/1 exposures."""
    q, t = col_of(quickstart), col_of(campaign)
    return (
        F.when((q == 1) & (t == 1), F.lit("quickstart_and_trial"))
        .when((q == 1) & (t == 0), F.lit("quickstart_only"))
        .when((q == 0) & (t == 1), F.lit("trial_campaign_only"))
        .otherwise(F.lit("control"))
    )


def funnel_anomaly(activated: Column | str, trial: Column | str, paid: Column | str) -> Column:
    """Unexpected funnel paths: paying or starting a trial without activating."""
    a, t, p = col_of(activated), col_of(trial), col_of(paid)
    return F.when((p == 1) & (a == 0), F.lit("paid_without_activation")).when(
        (t == 1) & (a == 0), F.lit("trial_without_activation")
    )


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole in exact decimal arithmetic, rounded half away from zero.

    NULL when whole is 0 or NULL.
    """
    numerator = (part.cast("long") * F.lit(100)).cast("decimal(38,15)")
    return F.round(F.try_divide(numerator, whole.cast("decimal(38,0)")), digits).cast("double")


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
