"""Byte-pair encoding against the tokenizers library, and decoding back to the text."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from cohortlake.llm import bpe

PARTS = [
    "the ", "  ", "\n", "<|endoftext|>", "'s", "'l", "é", "𲎰", "1", "!!", "東京", "\t", " ", "　", "ing", "aaa", "İ",
]


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(50))) for _ in range(300)]
    return [None, "", " ", "a" * 3000, "-" * 2001, "abcde" * 800, *mixed, mixed[0]]


def test_ids_equal_the_library(spark, vocabulary_file, texts, monkeypatch):
    library = Tokenizer.from_file(vocabulary_file)
    known = bpe.vocabulary(bpe.definition_of(vocabulary_file))
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [known.encode(t or "").tolist() for t in texts] == expected
    monkeypatch.setattr(bpe, "STRETCH", 7)
    assert [known.encode(t or "").tolist() for t in texts] == expected


def test_round_trip_keeps_other_columns(spark, vocabulary_file, texts):
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = bpe.encode(docs, vocabulary_file)
    assert encoded.columns == ["doc_id", "text", "ids"] and dict(encoded.dtypes)["ids"] == "array<int>"
    decoded = bpe.decode(encoded, vocabulary_file, "again")
    assert {r.doc_id: r.again for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_ids_that_are_not_utf8_and_null_ids(spark, vocabulary_file):
    known = bpe.vocabulary(bpe.definition_of(vocabulary_file))
    half = known.encode("é")[:1].tolist() if len(known.encode("é")) > 1 else [known.whole[b"\xc3"]]
    rows = spark.createDataFrame([(1, half), (2, None), (3, [])], "n long, ids array<int>")
    assert sorted(map(tuple, bpe.decode(rows, vocabulary_file).collect())) == [(1, "�"), (2, ""), (3, "")]


def test_document_digests(spark, vocabulary_file, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(vocabulary_file)
    found = {r[0]: tuple(r)[1:] for r in bpe.document_tokens(spark, str(tmp_path), vocabulary_file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), back)]
        assert found[i] == (len(ids), *digests)
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file).count() == 0
