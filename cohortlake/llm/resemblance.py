"""Near-duplicate texts: MinHash bands bring them together, an exact set join links them.

A text is the set of its distinct word shingles.  Two texts link when 100 times the
size of the intersection of their sets is at least ``percent`` times that of the union.

1. Every text gets MinHash values in bands.  Texts that agree in a band are
   candidates; each links to one hub of the band, never to every other member.
   The components of these links hold every linked pair together, up to the
   chance that a pair agrees in no band, ``(1 - (percent / 100) ** rows) ** bands``.
2. Within a candidate component, an exact join over the full sets finds the
   real links (see ``linked``).  Components of more than ``CHUNK`` shingles are
   dealt out to several tasks; what these leave apart is then compared
   band by band, so the work grows with the number of texts and not with its square.
3. The components of the real links are the result.

Equal texts are one node throughout, however many copies there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.text import (
    ASCII_LOWER, flat, gram_hashes, map_texts, mix64, prefix_hashes, span_hashes, whole_rows, words,
)
from cohortlake.operators.components import connected_components
from cohortlake.session import checkpoint_dir

CHUNK = 4_000_000
HUBS = 64
_CODES = np.arange(256)
#: Everything but ASCII white space.
IN_WORD = ~np.isin(_CODES, [9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``size`` words, linked from ``percent`` on, found by ``bands`` of ``rows`` MinHash values."""

    size: int = 5
    percent: int = 80
    bands: int = 26
    rows: int = 4


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(48-bit shingle ids, first id of each text); ids are distinct and sorted within a text.

    A text of fewer than ``size`` words has one shingle, its whole word sequence;
    one without words has none.
    """
    lowered = ASCII_LOWER[data]
    starts, ends, first = words(lowered, bounds, IN_WORD)
    hashes, n = span_hashes(prefix_hashes(lowered), starts, ends), np.diff(first)
    grams = gram_hashes(hashes, size)
    inside = np.repeat(first[1:], n)[: len(grams)] - np.arange(len(grams)) >= size
    row = np.repeat(np.arange(len(n)), n)[: len(grams)][inside]
    ids, rows = [grams[inside]], [row]
    for short in range(1, size):
        own = np.flatnonzero(n == short)
        ids.append(gram_hashes(hashes, short)[first[own]] if len(own) else np.zeros(0, np.uint64))
        rows.append(own)
    packed = (np.concatenate(rows).astype(np.uint64) << np.uint64(48)) | (np.concatenate(ids) >> np.uint64(16))
    packed.sort()
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])[: len(packed)]]
    edges = np.searchsorted(packed, np.arange(len(n), dtype=np.uint64) << np.uint64(48))
    return packed & np.uint64((1 << 48) - 1), np.append(edges, len(packed))


def band_keys(ids: np.ndarray, first: np.ndarray, like: Likeness) -> np.ndarray:
    """One key for each band of each non-empty set."""
    mixed, starts = mix64(ids), first[:-1][first[:-1] < first[1:]]
    keys = np.zeros((len(starts), like.bands), np.uint64)
    factors = mix64(np.arange(1, like.bands * like.rows + 1, dtype=np.uint64)) | np.uint64(1)
    for i, factor in enumerate(factors):
        band = i // like.rows
        keys[:, band] = mix64(keys[:, band] ^ np.minimum.reduceat(mixed * factor, starts) + np.uint64(band))
    return keys


def sketches(docs: DataFrame, text: str, keep: list[str], like: Likeness) -> DataFrame:
    """``keep`` columns, the text's ``node``, its number of shingles and its band keys (none if it has no words)."""

    def sketch(data: np.ndarray, bounds: np.ndarray) -> list:
        ids, first = shingle_sets(data, bounds, like.size)
        n = np.diff(first)
        keys = band_keys(ids, first, like).view(np.int64) if len(ids) else np.zeros((0, like.bands), np.int64)
        ends = np.concatenate([[0], np.cumsum((n > 0) * like.bands)]).astype(np.int32)
        return [n, pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))]

    noted = docs.withColumn("node", F.xxhash64(F.coalesce(text, F.lit(""))))
    return map_texts(noted, text, [*keep, "node"], "n_shingles long, bands array<long>", sketch)


def linked(sets: list[np.ndarray], percent: int, probe: np.ndarray | None = None) -> np.ndarray:
    """For each set the number of another one in its component (or its own), after an exact join.

    Sets are taken by size, their shingles by rarity.  An index leads from each of the rarest
    shingles of the sets seen so far to the sets that hold it; a linked pair shares at least one.
    Its lists are kept in blocks, one for each component, in order of size and of the shingle's
    position in the set.  Three kinds of entries are skipped:

    * those after the last position that leaves enough shingles for ``percent``, up to the next size;
    * all of a component that is linked already;
    * those that a very similar set has been compared with, if the shingles in which the two
      differ are too few to make up for what was missing there.

    With ``probe``, only pairs with at least one set marked there are compared.
    """
    count, lengths = len(sets), np.array([len(s) for s in sets])
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(seen, kind="stable")] = np.arange(len(seen))
    rare_first = np.split(rank[token], np.cumsum(lengths)[:-1])
    root = list(range(count))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def entry(size: int, position: int = 0, member: int = 0) -> int:
        return size << 64 | position << 32 | member

    low = (1 << 32) - 1
    index: dict[int, dict[int, list[int]]] = {}
    # Of each component, one member with the sets it doesn't link with and the most it can share with each.
    answers: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    for x in np.argsort(lengths, kind="stable").tolist():
        n = int(lengths[x])
        least = -(-n * percent // 100)
        own = np.sort(np.partition(rare_first[x], n - least)[: n - least + 1]).tolist()
        failed: dict[int, int] = {}
        derived: dict[int, int] = {}
        for place, key in enumerate(own):
            for component, block in index.get(key, {}).items():
                if find(component) == find(x):
                    continue
                at = bisect_left(block, entry(least))
                while at < len(block):
                    size, position, y = block[at] >> 64, block[at] >> 32 & low, block[at] & low
                    needed = -(-percent * (n + size) // (100 + percent))
                    if place > n - needed:
                        break
                    if position > size - needed:
                        at = bisect_left(block, entry(size + 1), at)
                        continue
                    at += 1
                    if y in failed or probe is not None and not (probe[x] or probe[y]):
                        continue
                    common = derived.get(y, needed)
                    if common >= needed:
                        common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if common < needed:
                        failed[y] = common
                        continue
                    similar = answers.pop(find(y), None)
                    root[max(find(x), find(y))] = min(find(x), find(y))
                    if similar is not None:
                        answers[find(x)] = similar
                        differ = n - len(np.intersect1d(sets[x], sets[similar[0]], assume_unique=True))
                        derived |= zip(similar[1].tolist(), (similar[2] + differ).tolist())
                    break
        home = find(x)
        if failed:
            answers[home] = x, np.array(list(failed), np.int32), np.array(list(failed.values()), np.int32)
        for place, key in enumerate(own):
            insort(index.setdefault(key, {}).setdefault(home, []), entry(n, place, x))
    return np.array([find(x) for x in range(count)])


def near_duplicates(docs: DataFrame, sketched: DataFrame, text: str, like: Likeness) -> DataFrame:
    """(node, component) of every text that links with a different one.

    ``sketched`` is the checkpointed result of ``sketches`` for ``docs``.
    """
    checkpoint_dir(docs.sparkSession)
    banded = sketched.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("_last"))
    hubs = hubs.where("hub != _last").select("band", "hub")
    near = banded.join(hubs, "band").where("node != hub").select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    together = connected_components(near.distinct())

    sizes = sketched.select("node", "n_shingles").distinct()
    members = together.join(sizes, "node")
    parts = members.groupBy("component").agg(
        F.count("*").alias("members"), F.ceil(F.sum("n_shingles") / CHUNK).cast("int").alias("parts")
    )
    # Of a component dealt out to several tasks, some members go to all of them, to link its parts.
    draw = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 40))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = members.join(parts, "component").select(
        "node", "component", "parts",
        F.explode(
            F.when(draw % F.col("members") < HUBS, everywhere).otherwise(F.array((draw % F.col("parts")).cast("int")))
        ).alias("part"),
    ).checkpoint()
    # Copies leave before the shuffle, so a common text is one row from each task.
    texts = docs.select(F.xxhash64(F.coalesce(text, F.lit(""))).alias("node"), F.col(text).alias("text")).dropDuplicates(["node"])
    placed = dealt.join(texts, "node")
    links = verified(placed.withColumn("probe", F.lit(None).cast("boolean")), ["component", "part"], like).checkpoint()
    if not dealt.where("parts > 1").isEmpty():
        links = links.unionByName(rest_of_large(dealt, links, sketched, texts, like))
    return connected_components(links)


def rest_of_large(dealt: DataFrame, links: DataFrame, sketched: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """Links still missing in components that were dealt out, between texts that share a band.

    In each band, the texts outside the main class of their component are compared with all
    others.  Bands whose texts are all in one class have nothing left to find, and
    of bands with the same texts one is enough.
    """
    large = dealt.where("parts > 1").select("node", "component").distinct()
    found = connected_components(links).withColumnRenamed("component", "label")
    labelled = large.join(found, "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = labelled.groupBy("component", "label").count().groupBy("component").agg(
        F.max_by("label", F.struct("count", "label")).alias("main")
    )
    marked = labelled.join(main, "component").select("node", "label", (F.col("label") != F.col("main")).alias("probe"))
    own = sketched.select("node", "n_shingles", "bands").dropDuplicates(["node"])
    banded = marked.join(own, "node").select(
        "node", "label", "probe", "n_shingles", F.explode(F.array_distinct("bands")).alias("band")
    ).checkpoint()
    asking = F.when(F.col("probe"), F.col("n_shingles"))
    open_bands = banded.groupBy("band").agg(
        F.ceil(F.sum("n_shingles") / CHUNK).alias("parts"), F.ceil(F.sum(asking) / CHUNK).alias("groups"),
        F.count("*").alias("members"), F.bit_xor("node").alias("mark"), F.bit_xor(F.xxhash64("node")).alias("other_mark"),
        (F.min("label") != F.max("label")).alias("open"),
    ).where("open").groupBy("parts", "groups", "members", "mark", "other_mark").agg(F.min("band").alias("band"))
    placed = banded.join(open_bands.select("band", "parts", "groups"), "band").withColumns({
        "part": F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")),
        "group": F.pmod(F.xxhash64("node", F.lit(3)), F.col("groups")),
    })
    against = placed.select(
        "node", "band", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"),
        F.lit(False).alias("probe"),
    )
    asked = placed.where("probe").select(
        "node", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "group", "probe"
    )
    pairs = against.unionByName(asked).groupBy("node", "band", "part", "group").agg(F.max("probe").alias("probe"))
    return verified(pairs.join(texts, "node"), ["band", "part", "group"], like)


def verified(placed: DataFrame, by: list[str], like: Likeness) -> DataFrame:
    """(src, dst) links that span the real components within each group of (node, text, probe) rows."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        nodes, probes = [], []
        for batch in batches:
            ids, first = shingle_sets(*flat(batch.column("text")), like.size)
            sets += np.split(ids, first[1:-1])
            nodes.append(batch.column("node").to_numpy())
            probes += batch.column("probe").to_pylist()
        node = np.concatenate(nodes)
        other = linked(sets, like.percent, None if None in probes else np.array(probes))
        moved = other != np.arange(len(other))
        yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[other[moved]])], names=["src", "dst"])

    return placed.select(*by, "node", "text", "probe").groupBy(*by).applyInArrow(join, "src long, dst long")


def classes(docs: DataFrame, key: str, text: str, like: Likeness) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest key reachable by links, the own one included.
    A text without words links with nothing.  A null key counts for no minimum.
    """
    checkpoint_dir(docs.sparkSession)
    sketched = sketches(docs, text, [key], like).checkpoint()
    found = near_duplicates(docs, sketched, text, like)
    labelled = sketched.select(key, "node", "n_shingles").join(found, "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    smallest = labelled.groupBy("label").agg(F.min(key).alias("_smallest"))
    return labelled.join(smallest, "label").select(
        key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_smallest")).otherwise(F.col(key)).alias("component_id")
    )


def one_of_each(docs: DataFrame, key: str, text: str, like: Likeness) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest key stays.

    Of repeated rows with that key, one stays.  All texts without words stay.
    """
    checkpoint_dir(docs.sparkSession)
    sketched = sketches(docs, text, [key], like).checkpoint()
    found = near_duplicates(docs, sketched, text, like)
    place = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), "node")
    first = sketched.where("n_shingles > 0").join(found, "node", "left").groupBy(
        F.coalesce("component", "node").alias("label")
    ).agg(F.min(place).alias("place")).select("place")
    body = F.coalesce(F.col(f"row.{text}"), F.lit(""))
    rows = whole_rows(docs, key).withColumn("node", F.xxhash64(body)).select(place.alias("place"), "row")
    has_words = body.rlike(r"[^\t-\r ]")
    # Whole documents are shuffled once: the join and the removal of repeated rows go by the same column.
    chosen = rows.where(has_words).join(first, "place", "left_semi").dropDuplicates(["place"])
    return chosen.select("row").unionByName(rows.where(~has_words).select("row")).select("row.*")
