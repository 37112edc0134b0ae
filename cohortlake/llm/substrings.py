"""Exact removal of repeated passages with difference-cover suffix sorting.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts earlier:
in a document with a smaller id, or further up in the same one.

One suffix array over a whole corpus would put every byte through several
shuffles.  Instead, the strings are dealt out by content, so that equal ones
always meet:

1. Each string is filed under its anchor, the 32-byte piece of it with the smallest
   hash.  Neighbouring strings mostly share their anchor and travel as one
   stretch: a row of hashes and positions for every 35 bytes or so.
2. Rows meet by anchor, in order.  Of equal stretches, all but the first are repeats.
   Where different stretches share an anchor, which happens at the edges of
   repeated passages, single strings have to be compared.
3. The text of those stretches is fetched, and each task sorts its suffixes by the
   difference-cover algorithm (``suffix_order``): sort the triples that start at
   two of three positions, recurse on their names, merge the remaining suffixes.
   Equal strings are then neighbours, and comparing adjacent prefixes finds them.
   Where a common line gives one anchor more stretches than a suffix array should hold,
   each task sorts those it has, and the strings left over are dealt out once more by
   their whole content and sorted by Spark, so that an anchor may have any number.

Defined cases: a null text is empty; a text under ``LENGTH`` bytes loses nothing;
documents with a null id come last; repeated rows count as one document and
keep the same bytes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.text import flat, mix64, pieces, prefix_hashes, span_hashes, whole_rows
from cohortlake.session import checkpoint_dir

LENGTH = 100
ANCHOR = 32
CHUNK_BYTES = 1 << 20
LAST = (1 << 63) - 1
#: Content of stretches that are known to be repeats before they meet others.
KNOWN = -(1 << 63)
PARTS = "anchor long, doc long, place long, part binary, alone boolean"
#: A stretch's place: first string's start, then 24 bits of the text's hash, then the number of strings.
TAG_BITS, COUNT_BITS = 24, 7


def packed_place(start: np.ndarray, tag: np.ndarray, count: np.ndarray) -> np.ndarray:
    return ((start.astype(np.int64) << TAG_BITS | tag) << COUNT_BITS) | count


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, number of strings) of packed places."""
    return place >> (TAG_BITS + COUNT_BITS), place & ((1 << COUNT_BITS) - 1)


def tags(place: np.ndarray) -> np.ndarray:
    return place >> COUNT_BITS & ((1 << TAG_BITS) - 1)


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start in the text, number of strings, anchor hash, content hash) of all stretches."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = span_hashes(sums, at, at + ANCHOR)
    # Hash above, position below: the smallest value also tells the leftmost place.
    least = (grams & np.uint64(~((1 << 30) - 1) & (1 << 64) - 1)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= LENGTH - ANCHOR + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - ANCHOR + 1 - width
    anchor = (np.minimum(least[: len(least) - rest], least[rest:]) & np.uint64((1 << 30) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    inside = np.arange(count) + LENGTH <= bounds[row + 1]
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(first)
    total = np.concatenate([[0], np.cumsum(inside)])
    n = np.diff(total[np.append(begin, count)])
    return (
        row[begin], begin - bounds[row[begin]], n, grams[anchor[begin]].view(np.int64),
        span_hashes(sums, begin, begin + n - 1 + LENGTH).view(np.int64),
    )


def rows_by_anchor(texts: DataFrame) -> DataFrame:
    """(anchor, content, doc, place) of every stretch; ``content`` is ``KNOWN`` for repeats within a piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                row, start, n, anchor, content = stretches(*flat(piece.column(0)))
                doc, tag = (piece.column(i).to_numpy()[row] for i in (1, 2))
                place = packed_place(start, tag, n)
                # A stretch with an earlier equal in the same piece is a repeat already.  It keeps no
                # anchor but is spread at random, so a common one sends one row from each piece.
                order = np.lexsort((place, doc, content, anchor))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
                leader = np.maximum.accumulate(np.where(again[order], 0, np.arange(len(order))))
                again[order] &= (doc[order] != doc[order[leader]]) | (place[order] != place[order[leader]])
                content = np.where(again, KNOWN, np.maximum(content, KNOWN + 1))
                anchor = np.where(again, mix64((place ^ doc).view(np.uint64)).view(np.int64), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor, content, doc, place)], names=["anchor", "content", "doc", "place"]
                )

    return texts.select("text", "doc", "tag").mapInArrow(cut, "anchor long, content long, doc long, place long")


def repeats_and_rivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of (anchor, content, doc, place): repeats, and firsts that share their anchor.

    The latter keep their ``anchor``.  Only the last row of a batch is carried on,
    so an anchor may have any number of rows.
    """
    names = ["anchor", "doc", "place"]
    last = np.zeros((5, 0), np.int64)  # first stretch of the open anchor, and whether it was sent
    first = np.zeros((4, 0), np.int64)  # first row of the open content
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(i).to_numpy() for i in range(4)])
        known = rows[2:, rows[1] == KNOWN]
        rows = rows[:, rows[1] != KNOWN]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(known.shape[1], pa.int64()), pa.array(known[0]), pa.array(known[1])], names=names
        )
        if not rows.shape[1]:
            continue
        joined = np.concatenate([first, rows], axis=1)
        new = np.ones(joined.shape[1], bool)
        new[1:] = (joined[0, 1:] != joined[0, :-1]) | (joined[1, 1:] != joined[1, :-1])
        leader = joined[:, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        repeat = ~new & ((joined[2] != leader[2]) | (joined[3] != leader[3]))
        first = leader[:, -1:]
        fresh = new.copy()
        if joined.shape[1] > rows.shape[1]:
            fresh[0] = False
        firsts = np.concatenate([last[:4], joined[:, fresh]], axis=1)
        sent = np.concatenate([last[4], np.zeros(fresh.sum(), np.int64)]).astype(bool)
        same = firsts[0, 1:] == firsts[0, :-1]
        rival = np.zeros(firsts.shape[1], bool)
        rival[1:] |= same
        rival[:-1] |= same
        out = rival & ~sent
        if firsts.shape[1]:
            last = np.concatenate([firsts[:, -1:], [[int(rival[-1] or sent[-1])]]])
        anchors = np.concatenate([np.zeros(repeat.sum(), np.int64), firsts[0, out]])
        contested = np.concatenate([np.zeros(repeat.sum(), bool), np.ones(out.sum(), bool)])
        yield pa.RecordBatch.from_arrays([
            pa.array(anchors, mask=~contested), pa.array(np.concatenate([joined[2, repeat], firsts[2, out]])),
            pa.array(np.concatenate([joined[3, repeat], firsts[3, out]])),
        ], names=names)


def combined(*columns: np.ndarray) -> np.ndarray:
    """One number for each row that sorts like the row's columns."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) + 1 > (1 << 62) // width:
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + column
    return key


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array of an array of positive numbers, by the difference cover {1, 2} of 3."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(4, np.int64)])
    # Where n is 1 modulo 3, an empty suffix keeps the two sampled classes apart.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([one, two])
    names, name = np.unique(
        combined(padded[sampled], padded[sampled + 1], padded[sampled + 2]), return_inverse=True
    )
    order = np.argsort(name, kind="stable") if len(names) == len(sampled) else suffix_order(name + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    sampled = sampled[order]

    rest = np.arange(0, n, 3)
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    keys = combined(np.concatenate([padded[rest], padded[one]]), np.concatenate([rank[rest + 1], rank[one + 1]]))
    by = np.argsort(keys[: len(rest)], kind="stable")
    rest = rest[by]
    before = np.searchsorted(keys[len(rest):], keys[: len(rest)][by])
    keys = combined(*(np.concatenate([x[rest + i], x[two + i]]) for i, x in enumerate((padded, padded, rank))))
    before += np.searchsorted(keys[len(rest):], keys[: len(rest)])
    merged = np.full(len(rest) + len(sampled), -1)
    merged[np.arange(len(rest)) + before] = rest
    merged[merged < 0] = sampled
    return merged[merged < n]


def compared_strings(
    data: np.ndarray, parts: list[bytes], doc: np.ndarray, place: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place in ``data``, stretch, start in the text, whether it also starts earlier) of the strings in these stretches.

    ``data`` are the joined ``parts``.
    """
    start, count = unpacked(place)
    begin = np.cumsum([0, *map(len, parts[:-1])])
    which = np.repeat(np.arange(len(parts)), count)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    owner, offset = np.full(len(data), -1), np.zeros(len(data), np.int64)
    owner[begin[which] + nth], offset[begin[which] + nth] = which, nth
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[owner[order] >= 0]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    equal = np.concatenate([
        (strings[order[i : i + 65536]][: len(order) - 1 - i] == strings[order[i + 1 : i + 65537]]).all(1)
        for i in range(0, len(order) - 1, 65536)
    ] or [np.zeros(0, bool)])
    group = np.concatenate([[0], np.cumsum(~equal)])
    which, nth = owner[order], offset[order]
    spot = start[which] + nth
    by = np.lexsort((spot, doc[which], group))
    new = np.concatenate([[True], group[by[1:]] != group[by[:-1]]])[: len(by)]
    leader = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    later = np.zeros(len(by), bool)
    later[by] = (doc[which[by]] != doc[which[leader]]) | (spot[by] != spot[leader])
    return order, which, spot, later


def repeated_strings(parts: list[bytes], doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(doc, place) of the strings in these stretches that also start earlier in one of them."""
    _, which, spot, later = compared_strings(np.frombuffer(b"".join(parts), np.uint8), parts, doc, place)
    return joined_strings(doc[which[later]], tags(place)[which[later]], spot[later])


def single_strings(parts: list[bytes], doc: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``PARTS`` rows of the strings in these stretches, each under a hash of its content.

    Repeats among them are known already: they have no ``part`` and are spread at random.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    at, which, spot, later = compared_strings(data, parts, doc, place)
    names = [field.split()[0] for field in PARTS.split(", ")]
    known, known_place = joined_strings(doc[which[later]], tags(place)[which[later]], spot[later])
    spread = mix64((known_place ^ known).view(np.uint64)).view(np.int64)
    yield pa.RecordBatch.from_arrays([
        pa.array(spread), pa.array(known), pa.array(known_place), pa.nulls(len(known), pa.binary()),
        pa.array(np.ones(len(known), bool)),
    ], names=names)
    at, which, spot = at[~later], which[~later], spot[~later]
    content = span_hashes(prefix_hashes(data), at, at + LENGTH).view(np.int64)
    own = packed_place(spot, tags(place)[which], np.ones(len(at), np.int64))
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for begin in range(0, len(at), 65536):
        some = slice(begin, begin + 65536)
        text = pa.py_buffer(strings[at[some]].tobytes())
        n = len(at[some])
        yield pa.RecordBatch.from_arrays([
            pa.array(content[some]), pa.array(doc[which[some]]), pa.array(own[some]),
            pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), n, [None, text]).cast(pa.binary()),
            pa.array(np.ones(n, bool)),
        ], names=names)


def repeated_singles(batch: pa.RecordBatch, first: tuple | None) -> tuple[pa.RecordBatch, tuple | None]:
    """Repeats among single strings in order of (part, doc, place), and the first row of the open string."""
    known = batch.filter(pc.is_null(batch.column("part"))).select(["doc", "place"])
    batch = batch.filter(pc.is_valid(batch.column("part")))
    if not batch.num_rows:
        return known, first
    parts, doc, place = batch.column("part").to_pylist(), batch.column("doc").to_numpy(), batch.column("place").to_numpy()
    if first is not None:
        parts, doc, place = [first[0], *parts], np.append(first[1], doc), np.append(first[2], place)
    strings, start = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, LENGTH), unpacked(place)[0]
    new = np.concatenate([[True], (strings[1:] != strings[:-1]).any(1)])
    leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc != doc[leader]) | (start != start[leader])
    last = leader[-1]
    found = pa.RecordBatch.from_arrays([
        pa.concat_arrays([known.column(0), pa.array(doc[later])]), pa.concat_arrays([known.column(1), pa.array(place[later])])
    ], names=["doc", "place"])
    return found, (parts[last], doc[last], place[last])


def joined_strings(doc: np.ndarray, tag: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(doc, place) of single strings, with neighbouring starts joined into stretches."""
    order = np.lexsort((start, tag, doc))
    doc, tag, start = doc[order], tag[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.arange(len(doc))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % LENGTH == 0  # a count has few bits
    first = np.flatnonzero(new)
    return doc[first], packed_place(start[first], tag[first], np.diff(np.append(first, len(doc))))


def sort_rivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare stretches anchor by anchor; several anchors share one suffix array of about ``CHUNK_BYTES``.

    Strings that are ``alone`` come in order and are compared with the one before.
    """
    held: list[pa.Table] = []
    first = None

    def settle(table: pa.Table) -> pa.RecordBatch:
        doc, place = repeated_strings(
            table.column("part").to_pylist(), table.column("doc").to_numpy(), table.column("place").to_numpy()
        )
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place)], names=["doc", "place"])

    size = 0
    for batch in batches:
        repeats, first = repeated_singles(batch.filter(batch.column("alone")), first)
        yield repeats
        batch, at = batch.filter(pc.invert(batch.column("alone"))), 0
        while at < batch.num_rows:
            anchors = batch.column("anchor").to_numpy()
            if size >= CHUNK_BYTES:
                open_anchor = held[-1].column("anchor")[-1].as_py()
                stop = at + int(np.argmax(np.append(anchors[at:] != open_anchor, True)))
            else:
                stop = min(batch.num_rows, at + 1 + (CHUNK_BYTES - size) // (2 * LENGTH))
            if stop > at:
                held.append(pa.Table.from_batches([batch.slice(at, stop - at)]))
                size += (stop - at) * 2 * LENGTH
            if size >= CHUNK_BYTES and stop < batch.num_rows and anchors[stop] != held[-1].column("anchor")[-1].as_py():
                yield settle(pa.concat_tables(held))
                held, size = [], 0
            at = stop
    if held:
        yield settle(pa.concat_tables(held))


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents with ``doc`` and ``tag``, which name a document's text in all later steps."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({
        "doc": F.coalesce(F.col(key), F.lit(LAST)).cast("long"),
        "tag": F.xxhash64(content).bitwiseAND(F.lit((1 << TAG_BITS) - 1)),
    })


def tag_of(place: str) -> F.Column:
    return F.shiftright(place, COUNT_BITS).bitwiseAND(F.lit((1 << TAG_BITS) - 1))


def rival_parts(texts: DataFrame, rivals: DataFrame) -> DataFrame:
    """``PARTS`` of stretches that share an anchor, or of single strings where too many stretches do."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, bounds = flat(piece.column(0))
                content, rivals = data.tobytes(), piece.column(2)
                owner = np.repeat(np.arange(piece.num_rows), np.diff(rivals.offsets.to_numpy()))
                anchor, place, crowded = (rivals.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
                start, count = unpacked(place)
                start, doc = start + bounds[owner], piece.column(1).to_numpy()[owner]
                parts = [content[a : a + n - 1 + LENGTH] for a, n in zip(start.tolist(), count.tolist())]
                few, many = np.flatnonzero(~crowded), np.flatnonzero(crowded)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[few]), pa.array(doc[few]), pa.array(place[few]),
                    pa.array([parts[i] for i in few], pa.binary()), pa.array(np.zeros(len(few), bool)),
                ], names=["anchor", "doc", "place", "part", "alone"])
                for begin in range(0, len(many), CHUNK_BYTES // (2 * LENGTH)):
                    some = many[begin : begin + CHUNK_BYTES // (2 * LENGTH)]
                    yield from single_strings([parts[i] for i in some], doc[some], place[some])

    crowds = rivals.groupBy("anchor").count().where(F.col("count") > CHUNK_BYTES // (2 * LENGTH))
    wanted = rivals.join(crowds, "anchor", "left").withColumn("tag", tag_of("place")).groupBy("doc", "tag").agg(
        F.collect_list(F.struct("anchor", "place", F.col("count").isNotNull().alias("crowded"))).alias("rivals")
    )
    return texts.join(wanted, ["doc", "tag"]).select("text", "doc", "rivals").mapInArrow(fetch, PARTS)


def marked(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, tag, places): all strings to remove, by document."""
    texts = keyed(docs.select(key, F.coalesce(text, F.lit("")).alias("text")), key, "text")
    met = rows_by_anchor(texts).repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "place")
    # Read twice below; as Parquet it takes less room than a checkpoint.
    written = f"{checkpoint_dir(docs.sparkSession)}/stretches-{uuid.uuid4().hex}"
    met.mapInArrow(repeats_and_rivals, "anchor long, doc long, place long").write.parquet(written)
    sifted = docs.sparkSession.read.parquet(written)

    single = rival_parts(texts, sifted.where("anchor is not null")).repartition("anchor").sortWithinPartitions(
        "anchor", "part", "doc", "place"
    ).mapInArrow(sort_rivals, "doc long, place long")
    places = sifted.where("anchor is null").select("doc", "place").unionByName(single)
    return places.withColumn("tag", tag_of("place")).groupBy("doc", "tag").agg(F.collect_list("place").alias("places"))


def removed_spans(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal byte runs that the strings at ``places`` cover."""
    start, count = unpacked(np.sort(places))
    end = np.maximum.accumulate(start + count - 1 + LENGTH)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def cut_repeats(docs: DataFrame, key: str, text: str, keep: list[str], outputs: str, describe: Callable) -> DataFrame:
    """``keep`` columns and what ``describe(kept bytes, bytes, removed, spans)`` makes of every document."""
    checkpoint_dir(docs.sparkSession)
    joined = keyed(docs, key, text).join(marked(docs, key, text), ["doc", "tag"], "left").select(
        F.coalesce(text, F.lit("")).alias("_text"), "places", *keep
    )
    added = T.StructType.fromDDL(outputs)
    schema = T.StructType([*joined.schema.fields[2:], *added.fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, bounds = flat(piece.column(0))
                content, made = data.tobytes(), []
                for i, places in enumerate(piece.column(1)):
                    own, removed, spans = content[bounds[i] : bounds[i + 1]], 0, 0
                    size = len(own)
                    if places.is_valid:
                        start, end = removed_spans(places.values.to_numpy())
                        removed, spans = int((end - start).sum()), len(start)
                        edges = [0, *np.column_stack([start, end]).reshape(-1).tolist(), size]
                        own = b"".join(own[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    made.append(describe(own, size, removed, spans))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[2:], *[pa.array(column) for column in zip(*made)]], names=schema.names
                )

    return joined.mapInArrow(cut, schema)


def without_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents without repeated passages; those left without text are dropped.

    A character of which only some bytes are repeated goes too.  ``n_chars``, where
    there is such a column, follows the text.
    """
    kept = cut_repeats(
        whole_rows(docs, key, text), key, text, ["row"], "kept string, cut boolean",
        lambda own, size, removed, spans: (own.decode("utf-8", "ignore"), removed > 0),
    ).where("kept != '' or not cut")
    changed = {text: F.when(F.col("cut"), F.col("kept")).otherwise(F.col(f"row.{text}"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("cut"), F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("row.n_chars")
        )
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_substring_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes that appear earlier are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(
        docs, "doc_id", "text", ["doc_id"], "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        lambda own, size, removed, spans: (size, removed, spans, hashlib.sha256(own).hexdigest()),
    )
