"""Whole texts as flat byte arrays: Arrow batches in, one NumPy pass over many texts.

Executors receive texts as Arrow batches.  The helpers here view such a batch
as one byte array plus row offsets, so that a per-text computation becomes a
few vectorised passes instead of a Python loop.  Batches are cut into pieces of
about ``PIECE_BYTES`` of text, which bounds the memory of the intermediate
arrays; only a single longer text makes a longer piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 1 << 21
PIECE_ROWS = 1 << 16
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * _BASE)


class Shared:
    """A fitted model that is broadcast once and unpacked once in each task."""

    def __init__(self, spark: SparkSession, value: Any):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value: Any = None

    def __getstate__(self) -> dict:
        return {"_packed": self._packed, "_value": None}

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = cloudpickle.loads(self._packed.value)
        return self._value


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string or binary column without nulls."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch, whose first column is the text, into pieces of at most ``limit`` bytes, or one row."""
    _, bounds = flat(batch.column(0))
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        stop = min(stop, start + PIECE_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def each_piece(texts: pa.Table, function: Callable, limit: int = 1 << 19) -> list:
    """``function(bytes, offsets)`` of small pieces of a fetched table, whose first column is the text."""
    return [function(*flat(piece.column(0))) for batch in texts.to_batches() for piece in pieces(batch, limit)]


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The ``columns``, and all columns together as ``row``, where names that an operator adds can't clash."""
    return docs.select(*columns, F.struct(*map(named, docs.columns)).alias("row"))


def named(column: str) -> Column:
    """The column of exactly this name, whatever signs the name has."""
    return F.col("`" + column.replace("`", "``") + "`")


def map_texts(
    docs: DataFrame,
    text: str,
    keep: list[str],
    outputs: str,
    function: Callable[[np.ndarray, np.ndarray], list],
) -> DataFrame:
    """``keep`` columns plus the columns that ``function(bytes, offsets)`` returns for each text.

    ``outputs`` declares the new columns as DDL.  A null text counts as empty.
    The rows stay in their partitions; nothing is shuffled.
    """
    frame = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"), *keep)
    added = T.StructType.fromDDL(outputs)
    schema = T.StructType([*frame.schema.fields[1:], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                made = function(*flat(piece.column(0)))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[1:], *[x if isinstance(x, pa.Array) else pa.array(x) for x in made]],
                    names=schema.names,
                )

    return frame.mapInArrow(run, schema)


class _Cache(dict):
    """A dict that is sent to tasks empty."""

    def __reduce__(self) -> tuple:
        return _Cache, ()


_POWERS = _Cache()


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of them."""
    if len(_POWERS.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(1 << max(16, int(size).bit_length()), base)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hashes`` turns them into the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal spans hash alike wherever they stand."""
    return mix64((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first word of each text) of the maximal runs of word bytes; no word crosses texts."""
    inside = is_word[data]
    before = np.empty_like(inside)
    before[1:], before[:1] = inside[:-1], False
    edges = bounds[1:-1]
    before[edges[edges < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1], after[-1:] = inside[1:], False
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def gram_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive token hashes (across texts too; callers mask those)."""
    count = max(0, len(tokens) - size + 1)
    total, factor = np.zeros(count, np.uint64), 1
    for i in range(size):
        total += tokens[i : i + count] * np.uint64(factor)
        factor = factor * int(_BASE) % (1 << 64)
    return mix64(total)


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each span [start, end)."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[ends] - sums[starts]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row for each byte, word or line) over each text; empty texts give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out
