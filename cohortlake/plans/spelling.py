"""Suggested corrections for labels that the fixed spelling lists don't cover.

Two labels are one edit apart if inserting, deleting or replacing one character turns one
into the other.  Comparing all pairs is avoided by an index: such labels share a text with
one character deleted.  Long labels would have many such texts, so they are found by their
halves instead: a single edit leaves the first or the second half as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.text import normalize_lower

#: Labels of up to so many characters are indexed by deletions.
SHORT = 100


def label_counts(field: str, *columns: tuple[DataFrame, str]) -> DataFrame:
    """(field, label, label_rows) of the non-empty labels in some columns, without case and padding."""
    labels = None
    for df, column in columns:
        part = df.select(normalize_lower(column).alias("label"))
        labels = part if labels is None else labels.unionByName(part)
    return labels.where("label != ''").groupBy("label").agg(F.count("*").alias("label_rows")).select(
        F.lit(field).alias("field"), "label", "label_rows"
    )


def index_keys(label: str, size: str):
    """Texts of which two labels share at least one if they are one edit apart."""
    text, n = F.col(label), F.col(size)
    deletions = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)))
    )
    # Both labels know the half of the shorter one.
    halves = F.flatten(F.transform(F.array(F.floor(n / 2), F.floor((n - 1) / 2)), lambda h: F.array(
        F.xxhash64(F.lit("first"), h, F.substring(text, F.lit(1), h.cast("int"))),
        F.xxhash64(F.lit("second"), h, F.substring(text, (n - h + 1).cast("int"), h.cast("int"))),
    )))
    none = F.array().cast("array<bigint>")
    whole = F.array(F.xxhash64(text))
    return F.array_distinct(F.concat(
        whole, F.when(n <= SHORT + 1, deletions).otherwise(none), F.when(n >= SHORT, halves).otherwise(none)
    ))


def label_misspellings(counts: DataFrame, least_length: int = 5) -> DataFrame:
    """For each label, the most frequent other one that is one edit away and has more rows."""
    sized = counts.withColumn("n", F.length("label")).where(F.col("n") >= least_length)
    keyed = sized.withColumn("key", F.explode(index_keys("label", "n"))).drop("n")
    other = keyed.select("field", "key", F.col("label").alias("other"), F.col("label_rows").alias("other_rows"))
    near = keyed.join(other, ["field", "key"]).where(
        (F.col("other_rows") > F.col("label_rows")) & (F.levenshtein("label", "other", 1) == 1)
    )
    best = F.min(F.struct((-F.col("other_rows")).alias("rows"), "other")).alias("best")
    return near.groupBy("field", "label", "label_rows").agg(best).select(
        "field", "label", "label_rows", F.col("best.other").alias("suggested_label"), (-F.col("best.rows")).alias("suggested_rows")
    )
