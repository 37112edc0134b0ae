"""Raw inputs: the five exports, read with a declared all-text schema.

The exports are text as delivered (CSV origin): nothing is trimmed, typed or
deduplicated on read, so every defect stays visible to the silver layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_users": (
        "user_id", "email", "signup_date", "utm_source", "lifecycle_stage",
        "raw_country", "created_at_str", "external_id",
    ),
    "raw_events": ("event_id", "user_id", "event_type", "event_ts", "session_id"),
    "raw_marketing_clicks": ("click_id", "user_id", "utm_source", "utm_campaign", "clicked_at"),
    "raw_subscriptions": (
        "subscription_id", "user_id", "plan", "amount", "currency",
        "start_date", "end_date", "invoice_id",
    ),
    "raw_feature_flags": ("user_id", "flag_name", "exposed_at"),
}

RAW_TABLES = tuple(RAW_COLUMNS)


def text_schema(name: str) -> StructType:
    """All-text, nullable schema of one raw input."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[name]])


def raw_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read one raw input from ``folder`` as ``name.parquet`` or ``name.csv``.

    The schema is declared, never inferred; CSV uses doubled quotes as escapes.
    ``multiline`` allows line breaks inside quoted CSV fields, at the price of one task per file.
    """
    reader = spark.read.schema(text_schema(name))
    path = raw_path(folder, name, fmt)
    if fmt == "csv":
        return reader.options(header=True, escape='"', multiLine=multiline).csv(path)
    return reader.format(fmt).load(path).select(*RAW_COLUMNS[name])


def read_all_raw(spark: SparkSession, folder: str, fmt: str = "parquet", multiline: bool = False) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name, fmt, multiline) for name in RAW_TABLES}
