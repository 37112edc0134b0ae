"""Byte-pair encoding and decoding of whole texts with a given byte-level vocabulary.

Merging pairs again and again takes more than linear time on long words.  This encoder
finds the result of the merges directly:

1. An Aho-Corasick automaton gives the longest token at every position of a word.
2. The encoder takes the longest token that is compatible with the one before it, goes
   on behind it, and steps back to a shorter token where nothing fits.  Places that
   lead nowhere are noted, so each is left only once.
3. Two neighbouring tokens are compatible if merging their bytes would never join a
   piece of the one with a piece of the other.  A sequence whose neighbours are all
   compatible is what the merges give, and there is exactly one.  Compatibilities are
   kept in a table as they are found.

Decoding looks up each token's bytes in one array by an offset table.

A null text counts as empty and has no tokens.  Special tokens written in a text
become these tokens.  Repeated rows give equal results; nothing is shuffled.  A long
text is split into words a stretch at a time, so it takes about as much memory as its tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.text import Shared, map_texts

NEVER = 1 << 62
#: Words and pairs that a worker remembers before it starts afresh.
REMEMBERED = 400_000
STRETCH = 1 << 20
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that Unicode 16 doesn't assign, but that later versions make letters or numbers.
NOT_YET_LETTERS = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
#: Stands for such a character while a text is split: neither letter, number nor space.
OTHER = "\ue000"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary, read from the text of its JSON file."""

    def __init__(self, definition: str):
        given = json.loads(definition)
        model, split = given["model"], given["pre_tokenizer"] or {}
        plain = not (given["normalizer"] or model.get("dropout") or model.get("ignore_merges") or split.get("add_prefix_space"))
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or not plain:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters = byte_letters()
        content = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in given["added_tokens"]}
        self.special = special
        self.special_split = regex.compile(f"({'|'.join(map(regex.escape, sorted(special, key=len, reverse=True)))})") if special else None

        tokens = content | {i: text.encode() for text, i in special.items()}
        self.size = np.zeros(max(tokens) + 1, np.int64)
        self.size[list(tokens)] = [len(b) for b in tokens.values()]
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = model["vocab"][left], model["vocab"][right]
            self.rank.setdefault(pair, rank)
            self.parts.setdefault(model["vocab"][left + right], pair)
        self.spines: dict[tuple[int, int], list[tuple[int, int]]] = {}
        # A token that the merges never give for its own bytes can't be part of a result.
        whole = {i: b for i, b in content.items() if i not in self.parts or self.first_joined(*self.parts[i]) == self.parts[i]}
        self.whole = named = {b: i for i, b in whole.items()}
        self.length, self.shorter = self.size.tolist(), [-1] * len(self.size)
        self.longest = ahocorasick.Automaton()
        for b, i in named.items():
            self.shorter[i] = next((named[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in named), -1)
            self.longest.add_word(b.decode("latin-1"), i)
        self.longest.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}

    def spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """Pieces of a token at its right (1) or left (0) edge, smallest first, each with the rank of the merge that ends it."""
        if (token, side) not in self.spines:
            pieces, ends, piece = [], NEVER, token
            while piece in self.parts:
                pieces.append((piece, ends))
                ends = self.rank[self.parts[piece]]
                piece = self.parts[piece][side]
            self.spines[token, side] = [(piece, ends), *reversed(pieces)]
        return self.spines[token, side]

    def first_joined(self, left: int, right: int) -> tuple[int, int] | None:
        """The pieces of two neighbours that the merges join across their border, if any."""
        one, two = self.spine(left, 1), self.spine(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = one[i], two[j]
            # Of equal merges, the one further left comes first.
            joined = self.rank.get((a, b), NEVER)
            if joined < a_ends and joined <= b_ends:
                return a, b
            if a_ends == b_ends == NEVER:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def fit(self, left: int, right: int) -> bool:
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        fits = self.compatible[left, right] = self.first_joined(left, right) is None
        return fits

    def word_tokens(self, word: bytes) -> list[int]:
        """Tokens of one word."""
        if word in self.whole:
            return [self.whole[word]]
        length, shorter, compatible = self.length, self.shorter, self.compatible
        longest = [0] * len(word)
        for last, token in self.longest.iter(word.decode("latin-1")):
            longest[last - length[token] + 1] = token
        longest.append(0)
        out, dead = [longest[0]], set()
        at, token, before = length[out[0]], longest[length[out[0]]], out[0]
        while at < len(word):
            end = at + length[token]
            fits = end not in dead and (before < 0 or compatible.get((before, token)))
            if fits is None:
                fits = self.fit(before, token)
            if fits:
                out.append(token)
                at, token, before = end, longest[end], token
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= length[token]
                before = out[-1] if out else -1
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        ids = array("i")
        for i, part in enumerate(self.special_split.split(text) if self.special_split else [text]):
            if i % 2:
                ids.append(self.special[part])
                continue
            for words in split_words(part):
                new = {w for w in set(words) if w not in self.known}
                if len(self.known) + len(new) > REMEMBERED:
                    self.known.clear()
                    new = set(words)
                for word in new:
                    self.known[word] = self.word_tokens(word.encode())
                ids.extend(chain.from_iterable(map(self.known.__getitem__, words)))
        return np.frombuffer(ids, np.int32) if ids else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """Bytes of a token sequence, a stretch at a time."""
        for at in range(0, len(ids), STRETCH // 8):
            some = ids[at : at + STRETCH // 8]
            size = self.size[some]
            ends = np.cumsum(size)
            place = np.repeat(self.start[some] - (ends - size), size) + np.arange(ends[-1])
            yield self.bytes[place].tobytes()


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100 (a quick test)."""
    try:
        return text.isascii() or text.encode("latin-1") is not None
    except UnicodeEncodeError:
        return False


def split_words(text: str) -> Iterator[list[str]]:
    """The words of a text in lists of about ``STRETCH`` characters; joined, they are the text."""
    at, step = 0, STRETCH
    while at < len(text):
        stretch = text[at : at + step]
        masked = stretch if is_latin(stretch) else NOT_YET_LETTERS.sub(OTHER, stretch)
        words = WORD.findall(masked)
        if at + step < len(text):
            # What follows may still change the last two.
            del words[-2:]
            if not words:
                step *= 2
                continue
        size = sum(map(len, words))
        if masked is not stretch and OTHER in masked:
            ends = np.cumsum([len(w) for w in words]).tolist()
            words = [stretch[a:b] for a, b in zip([0, *ends], ends)]
        yield words
        at, step = at + size, STRETCH


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary, made once in each worker process."""
    return Vocabulary(definition)


def definition_of(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all, by default) and the token ids of ``text`` as ``ids``, which replaces a column of that name.

    The vocabulary file is read by the driver and sent to all tasks.
    """
    shared = Shared(docs.sparkSession, definition_of(vocabulary_file))

    def run(data: np.ndarray, bounds: np.ndarray) -> list:
        known = vocabulary(shared.value)
        ids = [known.encode(data[a:b].tobytes().decode()) for a, b in zip(bounds, bounds[1:])]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))]

    kept = [c for c in keep or docs.columns if c != "ids"]
    return map_texts(docs, text, kept, "ids array<int>", run)


def map_ids(encoded: DataFrame, vocabulary_file: str, outputs: str, function) -> DataFrame:
    """``encoded`` with the columns that ``function(vocabulary, ids)`` returns for each row, in place of ``ids``."""
    shared = Shared(encoded.sparkSession, definition_of(vocabulary_file))
    added = T.StructType.fromDDL(outputs)
    others = [c for c in encoded.columns if c != "ids" and c not in added.names]
    frame = encoded.select("ids", *others)
    schema = T.StructType([*frame.schema.fields[1:], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(shared.value)
        for batch in batches:
            ids = batch.column(0).fill_null([])
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            rows = [function(known, values[a:b]) for a, b in zip(ends, ends[1:])]
            made = [pa.array(list(column)) for column in zip(*rows)] if rows else [pa.array([]) for _ in added]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=schema.names)

    return frame.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """``encoded`` with the decoded ``text`` in place of ``ids``; bytes that aren't UTF-8 become U+FFFD, null is no tokens."""
    return map_ids(
        encoded, vocabulary_file, f"`{text}` string",
        lambda known, ids: (b"".join(known.decode(ids)).decode(errors="replace"),),
    )


def digests(known: Vocabulary, ids: np.ndarray) -> tuple[int, str, str]:
    """Number of tokens, and SHA-256 of the comma-joined ids and of the decoded bytes."""
    joined, decoded = hashlib.sha256(), hashlib.sha256()
    for at in range(0, len(ids), STRETCH):
        joined.update((("," if at else "") + ",".join(map(str, ids[at : at + STRETCH].tolist()))).encode())
    for part in known.decode(ids):
        decoded.update(part)
    return len(ids), joined.hexdigest(), decoded.hexdigest()


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digest of the ids and of the decoded text.

    By default the vocabulary is ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.col("text"))
    encoded = encode(docs, path, keep=["doc_id"])
    return map_ids(encoded, path, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
