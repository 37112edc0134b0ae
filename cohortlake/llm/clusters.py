"""Group vectors around centroids, with zone maps that spare most comparisons.

The vectors are put in order along a Hilbert curve, which keeps near vectors together, and
cut into blocks.  Each block is one row with its smallest and largest value in every
dimension: its box.  In every round, the distances from a box to the centroids bound
those of all its vectors, so only centroids whose nearest possible distance is within the
smallest of the farthest ones are compared, in whole numbers and without rounding.

Values are ``scale`` times the given ones, rounded down.  The centroids start as the
``count`` vectors whose ids have the smallest hashes, and move to the rounded-down
mean of their vectors; one without vectors stays where it is.  Of equally near
centroids, the one with the smaller number counts.

Vectors that are null, of another length than ``dimensions``, or with a null or
non-finite value are left out.  Repeated rows each count.  With fewer vectors than
``count``, each starts a cluster; an empty table gives no rows.  Values too large for exact
64-bit distances raise an error.

Only the centroids and their sums pass through the driver: ``count`` rows, however many
vectors there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.text import Shared
from cohortlake.session import checkpoint_dir

#: Vectors in a block.
BLOCK = 256
#: Bits of each dimension that the curve looks at.
CURVE_BITS = 3
#: Up to this value, products of 64-bit floats add up exactly; up to the second, those of 64-bit integers do.
EXACT_FLOAT, EXACT_LONG = 1 << 20, 1 << 28


def hilbert_keys(vectors: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place of each vector on a Hilbert curve through all dimensions; ``vectors`` hold cells from 0 to 2 ** bits - 1.

    The cells are turned, from the coarsest level to the finest, into the orientation that
    the curve has there; their bits, read level by level, are then a Gray code of the place.
    """
    cells = vectors.T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for cell in cells:
            upper = (cell >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (cells[0] ^ cell) & low)
            cells[0] ^= np.where(upper, low, swapped)
            cell ^= swapped
    code = np.concatenate([cells >> level & 1 for level in range(bits - 1, -1, -1)])
    places = np.bitwise_xor.accumulate(code, axis=0).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(places, axis=0).T]


def whole_vectors(rows: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """(key, values) of the vectors that count, with whole numbers as values."""
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    fits = F.forall(F.col(vector), lambda x: F.abs(x.cast("double")) * scale < EXACT_LONG)
    return rows.where((F.size(vector) == dimensions) & usable).select(
        F.col(key).alias("key"),
        F.when(fits, values).otherwise(F.raise_error(F.lit("vector values are too large"))).cast("array<int>").alias("values"),
    )


def matrix(values: pa.ListArray, dimensions: int) -> np.ndarray:
    return values.flatten().to_numpy().reshape(-1, dimensions)


def placed_on_curve(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vectors`` with their ``place`` on the curve; values beyond ``scale`` count as the outermost cells."""
    schema = T.StructType([*vectors.schema.fields, T.StructField("place", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("values"), dimensions)
            # Cells are narrow around zero, where most values of long vectors lie.
            spread = np.sign(rows) * np.sqrt(np.minimum(np.abs(rows) / scale, 1))
            cells = np.clip((spread + 1) / 2 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells), pa.binary())], names=schema.names)

    return vectors.mapInArrow(run, schema)


def blocks(placed: DataFrame, dimensions: int) -> DataFrame:
    """One row for each block of neighbours on the curve: keys, values, and its box."""
    key = placed.schema["key"].dataType
    schema = T.StructType([
        T.StructField("keys", T.ArrayType(key)), T.StructField("values", T.BinaryType()),
        T.StructField("low", T.ArrayType(T.IntegerType())), T.StructField("high", T.ArrayType(T.IntegerType())),
    ])
    # Equal vectors have equal places; the key lets them be dealt out too.
    ordered = placed.repartitionByRange("place", "key").sortWithinPartitions("place", "key").select("key", "values")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = matrix(part.column("values"), dimensions)
                columns = [part.column("key")], [rows.tobytes()], [rows.min(0)], [rows.max(0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(rows)], columns[0][0]), *(pa.array(c) for c in columns[1:])],
                    names=schema.names,
                )

    return ordered.mapInArrow(run, schema)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest of some vector in the box."""
    below, above = low - centroids, centroids - high
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, squared distance) of the nearest centroid of each row, exactly."""
    exact = max(np.abs(rows).max(), np.abs(centroids).max()) <= EXACT_FLOAT
    kind = np.float64 if exact and rows.shape[1] <= 1024 else np.int64
    a, b = rows.astype(kind), centroids.astype(kind)
    distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(rows)), best].astype(np.int64)


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, values, cluster, squared distance) of each block."""
    for batch in batches:
        for at in range(batch.num_rows):
            rows = np.frombuffer(batch.column("values")[at].as_py(), np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            low, high = (batch.column(c)[at].values.to_numpy().astype(np.int64) for c in ("low", "high"))
            possible = candidates(low, high, centroids)
            best, distance = nearest(rows, centroids[possible])
            yield batch.column("keys")[at].values, rows, possible[best], distance


def moved(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    shared, (count, dimensions) = Shared(zones.sparkSession, centroids), centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for _, rows, cluster, _ in assigned(batches, shared.value):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sums[present] += np.add.reduceat(rows[order], first)
            sizes += np.bincount(cluster, minlength=count)
        there = np.flatnonzero(sizes)
        place = np.tile(np.arange(dimensions), len(there))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(there, dimensions)), pa.array(place), pa.array(sums[there].ravel()), pa.array(np.repeat(sizes[there], dimensions))],
            names=["cluster", "place", "total", "size"],
        )

    partial = zones.mapInArrow(add, "cluster long, place long, total long, size long")
    whole = [F.sum(c).cast("decimal(38,0)").alias(c) for c in ("total", "size")]
    partial = partial.select("cluster", "place", *[F.col(c).cast("decimal(28,0)").alias(c) for c in ("total", "size")])
    after = centroids.copy()
    for cluster, place, total, size in partial.groupBy("cluster", "place").agg(*whole).collect():
        after[cluster, place] = int(total) // int(size)
    return after


def cluster_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64, count: int = 40,
    rounds: int = 5, scale: int = 256, seed: int = 2,
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid) of every vector that counts.

    ``distance`` is squared, and the inertias are its sums over the cluster and over all vectors.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_dir(spark)}/clusters-{uuid.uuid4().hex}"
    vectors = whole_vectors(rows, key, vector, dimensions, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(draw, "values").limit(count).select("values").collect()
    blocks(placed_on_curve(vectors, dimensions, scale), dimensions).write.parquet(f"{folder}/blocks")
    zones = spark.read.parquet(f"{folder}/blocks")
    centroids = np.array([r.values for r in first], np.int64).reshape(-1, dimensions)
    if len(centroids):
        centroids = reduce(lambda c, _: moved(zones, c), range(rounds), centroids)
    shared = Shared(spark, centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, cluster, distance in assigned(batches, shared.value):
            yield pa.RecordBatch.from_arrays([keys, pa.array(cluster, pa.int32()), pa.array(distance)], names=["key", "cluster", "distance"])

    out = T.StructType([vectors.schema["key"], *T.StructType.fromDDL("cluster int, distance long").fields])
    zones.mapInArrow(final, out).write.parquet(f"{folder}/assigned")
    found = spark.read.parquet(f"{folder}/assigned")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(28,0)")).alias("total")).collect()}
    known = [(i, inertia[i], sum(inertia.values()), c.tolist()) for i, c in enumerate(centroids) if i in inertia]
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the digest of its centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
