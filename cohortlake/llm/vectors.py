"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again by a random direction.  A vector close to
a split goes to both sides (spill), so that near neighbours rarely part.  The
vectors of a leaf are compared by their exact cosine, and pairs that reach the
threshold link.

* The trees are fitted on a bounded random sample (``sample_rows``); all vectors are
  then put into leaves.  Below nodes with few sampled rows, a level's splits are
  those of the whole sample, so trees can be of any depth.  The number of trees
  grows with the depth such that a pair at the threshold meets with a chance of
  at least ``recall``.
* Within a large group of near vectors, splits part many more pairs than among evenly
  spread ones.  How many is measured on the sample, and a node is not split where its
  close pairs would meet less often than the number of trees allows for.
* Equal vectors are one node, however many rows hold them.
* Leaves of more than ``block`` vectors are compared in pairs of blocks, by as many tasks.
* A pair that meets in several leaves counts in the first one only.  A leaf returns
  link counts and a spanning set of links, never all pairs.

Vectors that are null, empty, zero or hold null or non-finite components link
with nothing, nor do vectors of different length.  A row without id has no links
and no component.  Rows with the same id and different vectors count as one
vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.text import Shared
from cohortlake.operators.components import connected_components
from cohortlake.session import checkpoint_dir

SPILL = 0.06  # share of a node's rows on either side of the median that go both ways


@dataclass
class Forest:
    """Directions and thresholds by tree and level; ``splits`` has those of well-sampled nodes."""

    directions: np.ndarray  # (trees, levels, size)
    bands: np.ndarray  # (trees, levels, 2): where spill begins and ends
    splits: list[dict[int, tuple[float, float]]]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every vector in every tree; leaves are numbered over all trees."""
        rows, leaves = [], []
        trees, levels = self.bands.shape[:2]
        for tree in range(trees):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(levels):
                along = (vectors @ self.directions[tree, level])[row]
                low, high = self.limits(tree, level, node)
                left, right = along <= high, along > low
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node * trees + tree)
        return np.concatenate(rows), np.concatenate(leaves)

    def limits(self, tree: int, level: int, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, which = np.unique(node, return_inverse=True)
        pairs = np.array([self.splits[tree].get(int(n), tuple(self.bands[tree, level])) for n in names]).reshape(-1, 2)
        return pairs[which, 0], pairs[which, 1]


def parting(cosine: float, rng: np.random.Generator) -> float:
    """Chance that one split parts two vectors of this cosine in spite of the spill."""
    a = rng.standard_normal(200_000)
    b = cosine * a + np.sqrt(1 - cosine**2) * rng.standard_normal(len(a))
    edge = np.quantile(a, 0.5 + SPILL)
    return 2 * float(np.mean((a < -edge) & (b > edge)))


def close_pairs_parted(members: np.ndarray, cosine: float, rng: np.random.Generator) -> float:
    """Mean share of close pairs that a split of these vectors parts; 0 if there is no large group of them."""
    some = members[rng.permutation(len(members))[:256]]
    one, two = np.nonzero(np.triu(some @ some.T >= cosine, 1))
    if len(one) < len(some):
        return 0.0
    chosen = rng.integers(0, len(one), 2000)
    along = some @ rng.standard_normal((some.shape[1], 64))
    low, high = np.quantile(along, [0.5 - SPILL, 0.5 + SPILL], axis=0)
    a, b = along[one[chosen]], along[two[chosen]]
    return float(np.mean((np.minimum(a, b) <= low) & (np.maximum(a, b) > high)))


def plant(sample: np.ndarray, rows: int, leaf_rows: int, cosine: float, recall: float, seed: int = 7) -> Forest:
    """Fit trees for ``rows`` vectors on the unit vectors of ``sample``."""
    rng = np.random.default_rng(seed)
    levels = max(0, int(np.ceil(np.log2(max(rows, 1) / leaf_rows))))
    stay = 1 - parting(cosine, rng)
    meet = stay**levels
    trees = 1 if meet >= recall else int(np.ceil(np.log(1 - recall) / np.log(1 - meet)))
    directions = rng.standard_normal((trees, levels, sample.shape[1])).astype(np.float32)
    bands, splits = np.zeros((trees, levels, 2)), [{} for _ in range(trees)]
    quantiles = [0.5 - SPILL, 0.5 + SPILL]
    for tree in range(trees):
        members = {1: (np.arange(len(sample)), 1.0)}
        for level in range(levels):
            along = sample @ directions[tree, level]
            bands[tree, level] = np.quantile(along, quantiles) if len(sample) else 0
            deeper = {}
            for node, (own, met) in members.items():
                if len(own) < 64:
                    continue
                met *= min(stay, 1 - close_pairs_parted(sample[own], cosine, rng))
                if met < meet * (1 - 1e-9):
                    # All go left from here on, so the node becomes one leaf.
                    splits[tree].update({node << down: (np.inf, np.inf) for down in range(levels - level)})
                    continue
                splits[tree][node] = low, high = tuple(np.quantile(along[own], quantiles))
                middle = (low + high) / 2
                deeper[2 * node] = own[along[own] <= middle], met
                deeper[2 * node + 1] = own[along[own] > middle], met
            members = deeper
    return Forest(directions, bands, splits)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length one, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def counted_before(linked: np.ndarray, start: int, holder: np.ndarray, leaf: np.ndarray, width: int = 1024) -> np.ndarray:
    """Which linked pairs, of the vectors from ``start`` on with all, share an earlier leaf.

    Vector ``holder[i]`` was in ``leaf[i]`` before; both are sorted by leaf.  Only leaves of
    linked vectors are looked up, ``width`` at a time, so memory doesn't grow with their number.
    """
    one, other = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    common = np.intersect1d(leaf[np.isin(holder, one + start)], leaf[np.isin(holder, other)])
    shared = np.zeros((len(one), len(other)), bool)
    for some in np.split(common, range(width, len(common), width)) if len(common) else []:
        near = slice(np.searchsorted(leaf, some[0]), np.searchsorted(leaf, some[-1], "right"))
        marks = []
        for rows in (one + start, other):
            held = np.isin(holder[near], rows) & np.isin(leaf[near], some)
            marks.append(np.zeros((len(rows), len(some)), np.float32))
            marks[-1][np.searchsorted(rows, holder[near][held]), np.searchsorted(some, leaf[near][held])] = 1
        shared |= marks[0] @ marks[1].T > 0
    before = np.zeros(linked.shape, bool)
    before[np.ix_(one, other)] = shared
    return before


def compare(
    unit: np.ndarray, copies: np.ndarray, side: np.ndarray, holder: np.ndarray, leaf: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """(linked vectors that no earlier leaf has counted, root of each vector's links) within a leaf.

    ``side`` tells the two blocks of a pair of blocks apart: only pairs across are
    compared, or all pairs if there is one block.  ``holder`` and ``leaf`` name the
    earlier leaves of each vector, sorted by leaf.
    """
    count, links, near = len(unit), np.zeros(len(unit), np.int64), []
    across = side.any() and not side.all()
    for start in range(0, count, 512):
        part = slice(start, start + 512)
        linked = unit[part] @ unit.T >= least
        linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
        if across:
            linked &= side[part, None] != side[None, :]
        fresh = linked & ~counted_before(linked, start, holder, leaf) if linked.any() else linked
        links[part] = fresh @ copies
        near.append(np.packbits(linked, axis=1))
    root = np.arange(count)
    busy = np.flatnonzero([rows.any() for block in near for rows in block])
    changed = len(busy) > 0
    while changed:
        before = root.copy()
        for i in busy:
            own = np.flatnonzero(np.unpackbits(near[i // 512][i % 512], count=count))
            least_root = min(root[i], root[own].min())
            root[own] = np.minimum(root[own], least_root)
            root[i] = least_root
        root = root[root]
        changed = (before != root).any()
    return links, root


def similar_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9, recall: float = 0.99,
    leaf_rows: int = 1000, sample_rows: int = 20_000, block: int = 4000,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row."""
    checkpoint_dir(rows.sparkSession)
    sound = F.col(key).isNotNull() & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    given = rows.select(key, F.when(sound, F.col(vector)).alias("vector"))
    nodes = given.where("vector is not null").groupBy("vector").agg(
        F.min(key).alias("node"), F.count("*").alias("copies")
    ).checkpoint()
    parts = [
        leaf_links(nodes.where(F.size("vector") == size), count, least, recall, leaf_rows, sample_rows, block)
        for size, count in nodes.groupBy(F.size("vector")).count().orderBy("count").collect()
    ]
    links = parts[0] if parts else rows.sparkSession.createDataFrame([], "node long, links long, root long")
    for part in parts[1:]:
        links = links.unionByName(part)
    links = links.checkpoint()
    found = connected_components(links.where("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(counted, "node", "left").join(found, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return given.join(known, "vector", "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", key).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def leaf_links(
    nodes: DataFrame, count: int, least: float, recall: float, leaf_rows: int, sample_rows: int, block: int
) -> DataFrame:
    """(node, links, root) rows of all leaves, for vectors of one length."""
    draw = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(min(1.0, sample_rows / count) * (1 << 30))
    sample = nodes.where(draw).select("vector").toArrow().column("vector").combine_chunks()
    size = nodes.select(F.size("vector")).first()[0]
    fitted = plant(unit_rows(sample) if len(sample) else np.zeros((0, size)), count, leaf_rows, least, recall)
    forest = Shared(nodes.sparkSession, fitted)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                row, leaf = forest.value.leaves(unit_rows(part.column("vector")))
                order = np.lexsort((leaf, row))
                ends = np.searchsorted(row[order], np.arange(part.num_rows + 1)).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))
                yield pa.RecordBatch.from_arrays([*part.columns, leaves], names=[*part.schema.names, "leaves"])

    field = nodes.schema["vector"].dataType.simpleString()
    kind = nodes.schema["node"].dataType.simpleString()
    assigned = nodes.select("node", "copies", "vector").mapInArrow(
        assign, f"node {kind}, copies long, vector {field}, leaves array<long>"
    ).withColumn("leaf", F.explode("leaves"))
    large = assigned.groupBy("leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = assigned.join(large, "leaf", "left").withColumns({"blocks": F.coalesce("blocks", F.lit(1))}).withColumn(
        "own", own
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "leaf", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "node", "copies",
        "vector", F.filter("leaves", lambda x: x < F.col("leaf")).alias("earlier"),
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        before = table.column("earlier").combine_chunks()
        leaf, holder = before.flatten().to_numpy(), pc.list_parent_indices(before).to_numpy()
        order = np.argsort(leaf, kind="stable")
        own, node = table.column("own").to_numpy(), table.column("node").to_numpy()
        links, root = compare(
            unit_rows(table.column("vector").combine_chunks()), table.column("copies").to_numpy(),
            own != own.min(), holder[order], leaf[order], least,
        )
        busy = (links > 0) | (root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[busy]), pa.array(links[busy]), pa.array(node[root[busy]])], names=["node", "links", "root"]
        )

    return dealt.groupBy("leaf", "a", "b").applyInArrow(join, f"node {kind}, links long, root {kind}")


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
