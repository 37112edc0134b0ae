"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words (a
shorter item is one window).  A document is contaminated where a whole window
occurs in it.  Since all words of a window must occur, it is enough to look for
its rarest one: the join goes over that word only.  Its place in the window says
where the window would have to start (positional bound), the text must be long
enough to hold it (length bound), and the words found there are then compared
exactly.

How rare a benchmark word is gets counted over all documents.  The benchmark is
broadcast in blocks of at most ``block_items`` items and ``block_chars``
characters; each block passes once over the documents, and nothing else moves.

A null or empty text has no words and no hits.  A null or wordless item has no
window.  Items with a null id mark words as hit but are not listed or counted.
Repeated documents are judged row by row; an item id that repeats counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.text import (
    ASCII_LOWER, Shared, flat, pieces, prefix_hashes, span_hashes, words,
)

WINDOW_WORDS = 10
_CODES = np.arange(256)
#: Digits, letters and everything beyond ASCII.
IN_WORD = (_CODES >= 128) | ((_CODES >= 48) & (_CODES <= 57)) | (((_CODES | 32) >= 97) & ((_CODES | 32) <= 122))


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-cased bytes, word starts, word ends, first word of each text, word hashes)."""
    lowered = ASCII_LOWER[data]
    starts, ends, first = words(lowered, bounds, IN_WORD)
    return lowered, starts, ends, first, span_hashes(prefix_hashes(lowered), starts, ends)


def member(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``values`` of members of the sorted ``table``, their places in it)."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = np.zeros(1 << 20, bool)
    marks[(table >> np.uint64(44)).astype(np.int64)] = True
    near = np.flatnonzero(marks[(values >> np.uint64(44)).astype(np.int64)])
    at = np.minimum(np.searchsorted(table, values[near]), len(table) - 1)
    same = table[at] == values[near]
    return near[same], at[same]


@dataclass
class Windows:
    """All windows of a block of items, reachable by the hash of their rarest word."""

    ids: list[str | None]  # item ids as text
    text: list[bytes]  # words of each distinct window, joined by spaces
    size: np.ndarray  # its number of words
    items: list[list[int]]  # the items that hold it
    key: np.ndarray  # hashes of rarest words, sorted
    first: np.ndarray  # key i leads to offers[first[i]:first[i + 1]]
    offers: np.ndarray  # (place of the rarest word, window)


def vocabulary(items: pa.Table) -> np.ndarray:
    return np.unique(tokens(*flat(items.column("text").combine_chunks()))[4])


def word_counts(docs: DataFrame, text: str, known: np.ndarray) -> np.ndarray:
    """How often each of the ``known`` word hashes occurs in all documents."""
    shared = Shared(docs.sparkSession, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for piece in pieces(batch):
                _, at = member(tokens(*flat(piece.column(0)))[4], shared.value)
                total += np.bincount(at, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    summed = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(known), np.int64)
    counts[summed.column("word").to_numpy()] = summed.column("n").to_numpy()
    return counts


def build_windows(items: pa.Table, known: np.ndarray, counts: np.ndarray) -> Windows:
    data, starts, ends, first, hashes = tokens(*flat(items.column("text").combine_chunks()))
    text, rarity = data.tobytes(), counts[np.searchsorted(known, hashes)]
    seen: dict[bytes, int] = {}
    holders: list[list[int]] = []
    offers: dict[int, set[tuple[int, int]]] = {}
    sizes = []
    for item, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        size = min(WINDOW_WORDS, b - a)
        for at in range(a, b - size + 1) if size else ():
            content = b" ".join(text[starts[i] : ends[i]] for i in range(at, at + size))
            window = seen.setdefault(content, len(seen))
            if window == len(holders):
                holders.append([])
                sizes.append(size)
                rarest = int(rarity[at : at + size].argmin())
                offers.setdefault(int(hashes[at + rarest]), set()).add((rarest, window))
            if holders[window][-1:] != [item]:  # items come one after the other
                holders[window].append(item)
    keys = sorted(offers)
    lengths = [len(offers[k]) for k in keys]
    return Windows(
        items.column("item_id").cast(pa.string()).to_pylist(), list(seen), np.array(sizes, np.int64), holders,
        np.array(keys, np.uint64), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64),
        np.array([o for k in keys for o in sorted(offers[k])], np.int64).reshape(-1, 2),
    )


def occurrences(block: Windows, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence of a window, and the first word of each text."""
    lowered, starts, ends, first, hashes = tokens(data, bounds)
    at, key = member(hashes, block.key)
    many = block.first[key + 1] - block.first[key]
    offer = np.repeat(block.first[key], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    place, window = block.offers[offer].T if len(offer) else np.zeros((2, 0), np.int64)
    begin = np.repeat(at, many) - place
    row = np.searchsorted(first, np.repeat(at, many), "right") - 1
    fits = (begin >= first[row]) & (begin + block.size[window] <= first[row + 1])
    begin, window = begin[fits], window[fits]
    text = np.where(IN_WORD[lowered], lowered, 32).astype(np.uint8)
    # Words of neighbouring texts never share a window here, so one look at the bytes settles it.
    last = begin + block.size[window] - 1
    flat_text = text.tobytes()
    exact = np.fromiter(
        (
            b" ".join(flat_text[a:b].split()) == block.text[w]
            for a, b, w in zip(starts[begin].tolist(), ends[last].tolist(), window.tolist())
        ),
        bool, len(begin),
    )
    return begin[exact], window[exact], first


def find_items(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
    block_items: int = 20_000, block_chars: int = 20_000_000,
) -> DataFrame:
    """``keep`` columns, ``n_words``, ``item_ids`` and ``hits`` of every document.

    ``hits`` are [start, end) pairs of word numbers, merged and in order; ``item_ids``
    the benchmark items (as text, sorted) with a window in the document.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.coalesce(text, F.lit("")).alias("text"), *keep, F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("item_ids"), F.array().cast("array<long>").alias("hits"),
    )
    schema = T.StructType(found.schema.fields)
    for items in item_blocks(benchmark, block_items, block_chars):
        known = vocabulary(items)
        block = Shared(spark, build_windows(items, known, word_counts(docs, text, known)))

        def search(batches: Iterator[pa.RecordBatch], block: Shared = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch):
                    yield with_hits(piece, block.value)

        found = found.mapInArrow(search, schema)
    return found.drop("text")


def item_blocks(benchmark: DataFrame, most: int, chars: int) -> Iterator[pa.Table]:
    """The benchmark in blocks of bounded size, at least one; each is fetched on its own."""
    items = benchmark.where("text is not null").select("item_id", "text")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // most), -(-size // chars))
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    for i in range(blocks):
        yield (items if blocks == 1 else items.where(block == i)).distinct().toArrow()


def with_hits(piece: pa.RecordBatch, block: Windows) -> pa.RecordBatch:
    """The rows with this block's items and hits added to those of earlier blocks."""
    begin, window, first = occurrences(block, *flat(piece.column(0)))
    rows = np.searchsorted(first, begin, "right") - 1
    items, hits = piece.column("item_ids").to_pylist(), piece.column("hits").to_pylist()
    order = np.argsort(begin, kind="stable")
    begin, window, rows = begin[order], window[order], rows[order]
    edges = np.searchsorted(rows, np.arange(piece.num_rows + 1))
    for row in np.unique(rows).tolist():
        own = slice(edges[row], edges[row + 1])
        holders = {block.ids[i] for w in np.unique(window[own]).tolist() for i in block.items[w]}
        items[row] = sorted({*items[row], *holders} - {None})
        spans = [*zip(hits[row][::2], hits[row][1::2])]
        spans += zip((begin[own] - first[row]).tolist(), (begin[own] - first[row] + block.size[window[own]]).tolist())
        hits[row] = merged(sorted(spans))
    columns = dict(zip(piece.schema.names, piece.columns)) | {
        "n_words": pa.array(np.diff(first)), "item_ids": pa.array(items, pa.list_(pa.string())),
        "hits": pa.array(hits, pa.list_(pa.int64())),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Sorted spans as a flat list, with touching and overlapping ones joined."""
    out: list[int] = []
    for start, end in spans:
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), ["doc_id"])
    hit = F.aggregate(
        F.sequence(F.lit(1), F.size("hits"), F.lit(2)), F.lit(0).cast("long"),
        lambda total, i: total + F.element_at("hits", i + 1) - F.element_at("hits", i),
    )
    return found.select(
        "doc_id", "n_words",
        F.when(F.size("hits") > 0, hit).otherwise(F.lit(0)).cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
