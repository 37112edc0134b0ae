"""Paid-conversion propensity: a logistic regression on signup attributes and 48-hour behaviour.

Features use only what is known 48 hours after signup: signup hour and
weekday, country, acquisition channel, exposure group, and counts of events
by (normalised) type in [signup, signup + 48h].  Nothing from subscriptions
or later events enters the features.  About a fifth of users, chosen by a
hash of their id, are held out and never trained on; the model is a Spark ML
pipeline, so training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.text import normalize_lower
from cohortlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_lit
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans.quality import earliest_signups
from cohortlake.session import checkpoint_dir

# Event types counted as behaviour features (after trimming and lower-casing).
BEHAVIOUR_EVENTS = (
    "page_view", "app_open", "search", "click_cta", "view_pricing",
    "complete_quiz", "start_trial", "invite_sent", "logout", "error",
)
CATEGORICAL = ("country", "acquisition_channel", "exposure_group")


def in_holdout(user_id) -> F.Column:
    """Fixed 20% holdout by a hash of the user id."""
    return F.pmod(F.xxhash64(user_id), F.lit(5)) == 0


def propensity_features(
    events: DataFrame, users: DataFrame, exposures: DataFrame, settings: Settings, policy: JoinPolicy, hot=None,
    min_age_days: int = 14,
) -> DataFrame:
    """One row per eligible user id: features, holdout flag (no label)."""
    anchors = earliest_signups(users).withColumnRenamed("earliest_signup_at", "signup_at")
    cutoff = F.unix_micros(micros_lit(settings.as_of_micros)) - F.lit(min_age_days * MICROS_PER_DAY)
    anchors = anchors.where(F.unix_micros("signup_at") <= cutoff)
    joined = keyed_join(
        events.select("user_id", "event_type", "event_ts"), anchors, "user_id", "inner", policy,
        spread=["event_ts", "event_type"], hot=hot,
    )
    delta = F.unix_micros("event_ts") - F.unix_micros("signup_at")
    early = joined.where((delta >= 0) & (delta <= F.lit(48 * MICROS_PER_HOUR))).withColumn(
        "_type", normalize_lower("event_type")
    )
    behaviour = early.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events_48h"),
        *[F.count_if(F.col("_type") == t).alias(f"n_{t}") for t in BEHAVIOUR_EVENTS],
    )
    profile = exposures.groupBy("user_id").agg(*[F.min(c).alias(c) for c in CATEGORICAL])
    count_cols = ["n_events_48h", *[f"n_{t}" for t in BEHAVIOUR_EVENTS]]
    base = anchors.join(profile, "user_id", "left").join(behaviour, "user_id", "left")
    return base.select(
        "user_id",
        in_holdout(F.col("user_id")).alias("in_holdout"),
        F.hour("signup_at").cast("double").alias("signup_hour"),
        F.dayofweek("signup_at").cast("double").alias("signup_weekday"),
        *[F.when(F.col(c).isNull(), F.lit("(none)")).when(F.col(c) == "", F.lit("(empty)")).otherwise(F.col(c)).alias(c)
          for c in CATEGORICAL],
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in count_cols],
    )


def paid_conversion_propensity(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on non-holdout users, score everyone: (user_id, score, in_holdout)."""
    data = features.join(labels.select("user_id", F.col("paid").cast("double").alias("label")), "user_id", "left")
    # Materialise the training table once: every pipeline stage and optimiser
    # pass reads it, and the checkpoint cuts its lineage back to the raw scans.
    checkpoint_dir(features.sparkSession)
    data = data.withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))).checkpoint()
    count_cols = [c for c in features.columns if c.startswith("n_")]
    # Countries and channels are free text: hashed, they need no vocabulary.
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="labels_hashed", numFeatures=1 << 12)
    assembler = VectorAssembler(
        inputCols=["signup_hour", "signup_weekday", *count_cols, "labels_hashed"],
        outputCol="features",
    )
    model = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[hasher, assembler, model])
    fitted = pipeline.fit(data.where(~F.col("in_holdout")))
    scored = fitted.transform(data)
    return scored.select(
        "user_id", vector_to_array("probability")[1].alias("score"), "in_holdout"
    )
