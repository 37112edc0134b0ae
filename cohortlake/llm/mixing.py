"""Mix document sources to target weights by Pfair scheduling.

Time is a row of slots, and each slot takes one block of about ``block_bytes`` of
text from one source.  A source with share w of the slots may place its block k
no earlier than slot floor(k / w), its release, and no later than just before
slot ceil((k + 1) / w), its deadline.  Taking the released block with the
earliest deadline in every slot meets all deadlines, so at any time each source
is less than one block away from its target.

The timetable has every block of every source.  It is worked out from the sizes of
the sources alone, in a few steps for each block; documents find their slot by a
join with it.  All documents are kept: where a source runs out, its slots stay
unused and the others go on in their own proportion.

Defined cases: a null source is a source of its own; a null or empty text has no
bytes and goes where its order puts it; repeated rows are placed one after the
other.  A document longer than a block starts in its own slot and delays the next
one of its source.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlake.llm.text import named
from cohortlake.session import checkpoint_dir

#: Shares are whole numbers that add up to about this, so rounding moves no source by a block in 10 ** 12 slots.
WHOLE = 1 << 40
#: Timetables of up to so many blocks are sent to all tasks; longer ones are written in parts of this size.
SMALL = 200_000


def whole_shares(weights: dict, sizes: dict, cycle: int) -> list[int]:
    """Share of every source in ``sizes``; those without weight get one slot of every ``cycle`` together."""
    given = {s: float(weights.get(s) or 0.0) for s in sizes}
    others = {s: max(size, 1) ** 0.5 for s, size in sizes.items() if given[s] <= 0}
    listed = sum(w for w in given.values() if w > 0)
    scale = listed / max(cycle - 1, 1) / sum(others.values()) if listed and others else 1.0
    exact = [others[s] * scale if s in others else given[s] for s in sizes]
    total = sum(exact)
    return [max(1, round(w / total * WHOLE)) for w in exact]


def timetable(shares: list[int], blocks: list[int] | None = None) -> Iterator[tuple[int, int, int, int, int, int]]:
    """All blocks, earliest deadline first: (stream, its blocks, nth block, release, deadline, slot).

    By default each stream has as many blocks as its share, which makes one full cycle.
    """
    total, blocks = sum(shares), blocks or shares
    coming = [(0, stream, 0) for stream in range(len(shares))]
    waiting: list[tuple[int, int, int, int]] = []
    slot = 0
    while coming or waiting:
        if not waiting:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            release, stream, nth = heapq.heappop(coming)
            heapq.heappush(waiting, (-(-(nth + 1) * total // shares[stream]), stream, nth, release))
        deadline, stream, nth, release = heapq.heappop(waiting)
        yield stream, blocks[stream], nth, release, deadline, slot
        if nth + 1 < blocks[stream]:
            heapq.heappush(coming, ((nth + 1) * total // shares[stream], stream, nth + 1))
        slot += 1


def scheduled(spark: SparkSession, sizes: pa.Table, weights: dict | None, block_bytes: int, cycle: int) -> DataFrame:
    """(_source, _block, slot, release, deadline) of all blocks, from (_source, bytes)."""
    source, size = sizes.column("_source").combine_chunks(), sizes.column("bytes").to_pylist()
    shares = whole_shares(weights or {}, dict(zip(source.to_pylist(), size)), cycle)
    rows = timetable(shares, [n // block_bytes + 1 for n in size])

    def part() -> DataFrame:
        columns = np.array(list(islice(rows, SMALL)), np.int64).reshape(-1, 6).T
        stream, _, nth, release, deadline, slot = (pa.array(column) for column in columns)
        return spark.createDataFrame(pa.table({
            "_source": source.take(stream), "_block": nth, "slot": slot, "release": release, "deadline": deadline,
        }))

    total = sum(n // block_bytes + 1 for n in size)
    if total <= SMALL:
        return F.broadcast(part())
    # Written part by part, so that a timetable of any length fits into memory.
    folder = f"{checkpoint_dir(spark)}/timetable-{uuid.uuid4().hex}"
    for _ in range(0, total, SMALL):
        part().write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source", text: str = "text",
    key: str = "doc_id", block_bytes: int = 1 << 18, cycle: int = 1000, run_rows: int = 20_000,
    slots_per_shard: int = 256, most_blocks: int = 2_000_000,
) -> DataFrame:
    """All columns of ``docs`` with their place in the mix.

    Added are ``shard`` (a run of slots), ``slot``, the ``release`` and ``deadline``
    of the document's block, and ``start``, its first byte in its source's
    stream.  Reading by (slot, start) gives the mix.  Without ``weights`` a source
    counts by the square root of its size, which lifts small sources; sources
    that ``weights`` leaves out get one slot of every ``cycle`` together, divided in
    the same way.  Added columns replace columns of the same name.  For more than
    ``most_blocks`` blocks of text, the blocks are made larger, so the timetable has at most
    so many rows, and one more for each source.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))
    sizes = sizes.toArrow().sort_by("_source")
    rows = sum(sizes.column("n").to_pylist())
    block_bytes = max(block_bytes, -(-sum(sizes.column("bytes").to_pylist()) // most_blocks))
    # A struct, so that a null source equals itself in joins.
    slots = scheduled(docs.sparkSession, sizes, weights, block_bytes, cycle).withColumn(
        "_stream", F.struct("_source")
    ).drop("_source")

    # Each source is put into a fixed random order and cut into runs of at most about run_rows
    # documents, so that no task has to add up the sizes of a whole source.
    kept = docs.drop("shard", "slot", "release", "deadline", "start")
    draw = F.xxhash64(F.col(key), F.col(text))
    # The document's own columns are kept apart, so no name can clash.
    placed = docs.select(
        F.struct(*map(named, kept.columns)).alias("row"), F.struct(F.col(source).alias("_source")).alias("_stream"),
        draw.alias("_draw"), F.pmod(F.shiftright(draw, 20), F.lit(max(1, -(-rows // run_rows)))).alias("_run"), size.alias("_size"),
    )
    before = Window.partitionBy("_stream").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    run_starts = placed.groupBy("_stream", "_run").agg(F.sum("_size").alias("_bytes")).select(
        "_stream", "_run", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_from")
    )
    inside = Window.partitionBy("_stream", "_run").orderBy("_draw").rowsBetween(Window.unboundedPreceding, -1)
    started = placed.withColumn("_before", F.coalesce(F.sum("_size").over(inside), F.lit(0))).join(
        run_starts, ["_stream", "_run"]
    ).withColumn("start", F.col("_from") + F.col("_before")).withColumn("_block", F.floor(F.col("start") / block_bytes))
    timed = started.join(slots, ["_stream", "_block"])
    return timed.select(
        "row.*", F.floor(F.col("slot") / slots_per_shard).alias("shard"), "slot", "release", "deadline", "start"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
