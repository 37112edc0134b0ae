"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cohortlake.llm import collocations


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    f: dict[str, Counter] = {}
    for _, text, lang in rows:
        count = f.setdefault(lang if lang is not None else "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        n = sum(a for p, a in count.items() if len(p) == 1)
        found = []
        for phrase, a in count.items():
            if len(phrase) == 1 or a < least:
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                for k in range(1, len(phrase))
            )
            if len(phrase) == 2 and any(len(q) == 3 and phrase in (q[:2], q[1:]) and b >= least and 100 * b >= 50 * a for q, b in count.items()):
                continue
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, so that phrases repeat; with odd white space, signs and languages."""
    rng = random.Random(9)
    vocabulary = ["Of", "the", "New", "York", "city", "é", "東京", "a\x01b", "x" * 50, "İ"] + [f"w{i}" for i in range(12)]
    between = [" "] * 12 + ["  ", "\t", ", ", ".\n", "\r", "!", "\xa0"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(between) for _ in range(rng.randrange(90))) for _ in range(150)]
    texts += [None, "", " ", ".", "new york city"] + ["New York City stays"] * 40
    return [(i, t, rng.choice(["en", "de", None, "und", ""])) for i, t in enumerate(texts)]


@pytest.mark.parametrize("budget", [20, 10**6])
def test_collocations_equal_plain_counts(spark, rows, monkeypatch, budget):
    monkeypatch.setattr(collocations, "BUDGET", budget)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(4)
    found = sorted(map(tuple, collocations.collocations(docs, top=25).collect()))
    assert found == plain_collocations(rows, 10, 25)


def test_long_text_is_cut_between_pieces(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "PIECE_BYTES", 100)
    long = [(1, "\n".join(t or "" for _, t, _ in rows), "en")]
    docs = spark.createDataFrame(long, "doc_id long, text string, lang string")
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain_collocations(long, 10, 2000)


def test_large_counts_and_empty_table(spark):
    large = 3 * 10**12
    counts = spark.createDataFrame(
        [("en", "a b", 2, large), ("en", "a", 1, large + 7), ("en", "b", 1, 2 * large)], "lang string, phrase string, words int, n long"
    )
    assert collocations.scored(counts).first().score == 1_000_000 * large * large // ((large + 7) * 2 * large)
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
