"""Near-duplicate joins, passage removal and vector links against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from cohortlake.llm import paragraphs, resemblance, substrings, vectors
from cohortlake.llm.jaccard import THREE_WORDS

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "eno", "iru", "ost", "ulé")]


def text_of(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: groups of near copies, exact copies, short, empty, blank, repeating and null ones."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "TWO words", "é" * 40, "ab " * 300]
    for size in (60, 120, 400):
        for _ in range(6):
            base = text_of(rng, size)
            texts += [base] + [edited(rng, base, rng.randrange(5)) for _ in range(rng.randrange(6))]
    texts += [texts[12]] * 30
    shared = text_of(rng, 40)
    texts += [f"{text_of(rng, 50)}\n{shared}\n{text_of(rng, 30)}" for _ in range(12)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(5)


def brute_classes(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[key] = grams
    label = {key: key for key in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return {key: (len(sets[key]), label[key]) for key in sets}


@pytest.mark.parametrize("like", [THREE_WORDS, resemblance.Likeness()])
def test_classes_equal_all_pairs(spark, rows, like):
    found = resemblance.classes(frame(spark, rows), "doc_id", "text", like).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == brute_classes(rows, like.size, like.percent)


def test_classes_equal_all_pairs_when_dealt_out(spark, rows, monkeypatch):
    monkeypatch.setattr(resemblance, "CHUNK", 500)
    monkeypatch.setattr(resemblance, "HUBS", 1)
    found = resemblance.classes(frame(spark, rows), "doc_id", "text", THREE_WORDS).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == brute_classes(rows, 3, 90)


def test_one_of_each_class_stays_with_all_columns(spark, rows):
    kept = resemblance.one_of_each(frame(spark, rows), "doc_id", "text", THREE_WORDS)
    assert kept.columns == ["doc_id", "text", "node"]
    classes = brute_classes(rows, 3, 90)
    wordless = {key for key, (n, _) in classes.items() if not n}
    assert sorted(r[0] for r in kept.collect()) == sorted({c for _, c in classes.values()} | wordless)


def test_whole_documents_are_shuffled_once(spark, rows):
    kept = resemblance.one_of_each(frame(spark, rows), "doc_id", "text", THREE_WORDS)
    plan = kept._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[ :+|-]*", line)[0]) for line in plan]
    dealt = 0
    for i, line in enumerate(plan):
        if "Exchange hashpartitioning" in line:
            below = next(x for x in plan[i + 1 :] if "Project" in x or "Aggregate" in x or "Filter" in x)
            dealt += " AS row#" in below or "row#" in below
    assert dealt == 1


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(1)
    for n in [*range(12), 50, 301]:
        for most in (1, 3, 250):
            text = rng.integers(1, most + 1, n)
            assert substrings.suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def brute_repeats(rows) -> dict[int, tuple]:
    seen, out = set(), {}
    for key, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[key] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(spark, rows, tmp_path):
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = substrings.document_substring_repeats(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_repeats(rows)


def test_passages_around_a_common_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 4000)
    sizes, rival_parts = [], substrings.rival_parts

    def noted(*given):
        parts = rival_parts(*given).cache()
        sizes.extend(r["count"] for r in parts.where("not alone").groupBy("anchor").count().collect())
        sizes.append(-parts.where("alone").count())
        return parts

    monkeypatch.setattr(substrings, "rival_parts", noted)
    rng = random.Random(8)
    line, passage = text_of(rng, 14)[:70], text_of(rng, 30)[:112]
    docs = [(i, f"{text_of(rng, 30)}{line}{text_of(rng, 30)}{passage}{text_of(rng, 9)}", "") for i in range(90)]
    frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    found = substrings.document_substring_repeats(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_repeats(docs)
    assert max(sizes) <= 20 and min(sizes) < 0


def test_repeated_rows_keep_the_same_bytes(spark):
    text = text_of(random.Random(2), 80)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    kept = substrings.without_repeats(docs, "doc_id", "text").collect()
    assert [tuple(r) for r in kept] == [(1, text), (1, text)]


def test_repeated_paragraphs_keep_their_first(spark, rows):
    found = paragraphs.repeated_paragraphs(frame(spark, rows)).collect()
    groups = {}
    for row in found:
        groups.setdefault((row.first_doc_id, row.first_paragraph), []).append(row)
    assert all(len(g) == g[0].group_size > 1 and sum(r.kept for r in g) == 1 for g in groups.values())
    shared = [g for g in groups.values() if len({r.doc_id for r in g}) == 12 and {r.paragraph for r in g} == {1}]
    assert len(shared) == 1


def brute_removals(docs: list[tuple]) -> dict[tuple, tuple]:
    """(first place of the group, group size, kept, lead kept) of every repeated paragraph, by comparing all pairs."""
    units = []
    for key, text in docs:
        short: list[tuple[int, str]] = []
        for number, line in [*enumerate((text or "").split("\n")), (None, None)]:
            if line is not None and len(line.split()) < 20:
                short += [(number, line)] if line.split() else []
                continue
            if sum(len(s.split()) for _, s in short) >= 20:
                units.append(((key, short[0][0]), "", "\n".join(s for _, s in short)))
                short = []
            if line is not None:
                units.append(((key, short[0][0] if short else number), "\n".join(s for _, s in short), line))
            short = []
    classes = brute_classes([(place, content) for place, _, content in units], 5, 80)
    out = {}
    for place, lead, _ in units:
        same = [(p, other) for p, other, _ in units if classes[p][1] == classes[place][1]]
        if len(same) > 1:
            first = min(p for p, _ in same)
            out[place] = (first, len(same), place == first, place == min(p for p, other in same if other == lead))
    return out


def test_paragraphs_equal_all_pairs_and_short_lines_stay(spark):
    rng = random.Random(12)
    long = [text_of(rng, n) for n in (20, 25, 60)]
    short = ["All rights reserved", "Of.", "ha " * 12, "", " ", text_of(rng, 19)]
    docs = [(i, "\n".join(rng.choice(short + long + [text_of(rng, 30)]) for _ in range(rng.randrange(9)))) for i in range(60)]
    docs += [(90, None), (91, "Of."), (92, "Of."), (93, short[5]), (94, short[5]), (95, edited(rng, long[2], 1))]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {
        (r.doc_id, r.paragraph): ((r.first_doc_id, r.first_paragraph), r.group_size, r.kept, r.lead_kept) for r in found
    } == brute_removals(docs)
    assert not {91, 92, 93, 94} & {r.doc_id for r in found}


def test_paragraph_repeats_of_every_document(spark, tmp_path):
    line = text_of(random.Random(13), 30)
    docs = [(1, f"Hello\n{line}"), (2, f"{line}\n{line}\nBye"), (3, None), (4, "Hello")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in paragraphs.document_paragraph_repeats(spark, str(tmp_path)).collect()}
    assert found == {1: (0, None, None), 2: (2, [0, 1], [1]), 3: (0, None, None), 4: (0, None, None)}


def test_passages_inside_longer_lines_are_found(spark, tmp_path):
    rng = random.Random(17)
    passages = [text_of(rng, 50) for _ in range(20)]
    docs = [(i, f"{text_of(rng, 30)} {passages[i % 20]} {text_of(rng, rng.randrange(40))}") for i in range(40)]
    docs += [(40 + i, f"{text_of(rng, 25)}\n{text_of(rng, 90)}") for i in range(20)]
    docs.append((60, f"{text_of(rng, 21)}\n{text_of(rng, 40)} {passages[0]}"))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_removed, r.removed, r.repeats) for r in paragraphs.document_paragraph_repeats(spark, str(tmp_path)).collect()}
    alone = (0, None, None)
    expected = {i: alone if i < 20 or i >= 40 else (1, [0], [i - 20]) for i in range(60)}
    assert found == expected | {60: (1, [1], [0])}


def test_marks_take_memory_in_proportion_to_the_text():
    data = np.frombuffer(text_of(random.Random(3), 200_000).encode(), np.uint8)
    paragraphs.passage_marks(data, np.array([0, len(data)]))  # fills the cache of powers
    tracemalloc.start()
    text, at, _ = paragraphs.passage_marks(data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(text) > 200_000 / 50 and peak < 30 * len(data)


@pytest.mark.parametrize("width", [1, 2, 5, 26])
def test_first_smallest_of_each_run(width):
    values = np.random.default_rng(2).integers(0, 9, 300).astype(np.uint64)
    expected = [i + int(values[i : i + width].argmin()) for i in range(300 - width + 1)]
    assert paragraphs.first_smallest(values, width).tolist() == expected
    assert len(paragraphs.first_smallest(values[: width - 1], width)) == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 16))
    all_rows = np.concatenate([base, base[:40] + 0.05 * rng.standard_normal((40, 16)), base[:5]]).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(all_rows)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [1.0, 2.0])]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in vectors.similar_vectors(given, leaf_rows=50, block=20).collect()}
    unit = all_rows / np.linalg.norm(all_rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert np.mean([found[i].n_links == n for i, n in enumerate(links)]) > 0.95
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert all(found[i].component_id == i - 150 for i in range(150, 190) if found[i].n_links)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_trees_keep_large_groups_of_near_vectors_together():
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((9000, 32))
    rows[:3000] = rows[0] + 0.27 * rng.standard_normal((3000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    row, leaf = vectors.plant(rows, len(rows), 150, 0.9, 0.99).leaves(rows)
    one, two = rng.integers(0, 3000, (2, 1500))
    close = (rows[one] * rows[two]).sum(1) >= 0.9
    leaves = [set() for _ in rows]
    for r, name in zip(row.tolist(), leaf.tolist()):
        leaves[r].add(name)
    assert close.sum() > 500
    assert np.mean([bool(leaves[a] & leaves[b]) for a, b in zip(one[close], two[close])]) > 0.98
    assert np.unique(leaf, return_counts=True)[1].max() < 6000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resemblance.classes(docs, "doc_id", "text", THREE_WORDS).count() == 0
    assert substrings.without_repeats(docs, "doc_id", "text").count() == 0
    assert paragraphs.repeated_paragraphs(docs).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_set_join_finds_the_components_of_all_pairs(percent):
    rng = random.Random(percent)
    for _ in range(60):
        sets: list[set[int]] = []
        for _ in range(rng.randrange(1, 40)):
            if sets and rng.random() < 0.75:
                near = rng.choice(sets) ^ {rng.randrange(60) for _ in range(rng.randrange(4))}
                sets.append(near or {0})
            else:
                sets.append({rng.randrange(60) for _ in range(rng.randrange(1, 30))})
        asked = [rng.random() < 0.4 for _ in sets]
        for probe in (None, asked):
            label = list(range(len(sets)))
            for a, b in combinations(range(len(sets)), 2):
                if (probe is None or probe[a] or probe[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((label[a], label[b]))
                    label = [low if x == high else x for x in label]
            arrays = [np.array(sorted(s), np.uint64) for s in sets]
            assert resemblance.linked(arrays, percent, None if probe is None else np.array(probe)).tolist() == label


def test_chains_of_weakly_similar_texts_take_work_in_proportion(spark, monkeypatch):
    """Neighbours in a chain share seven tenths of their shingles: all are candidates, none link."""
    monkeypatch.setattr(resemblance, "CHUNK", 2000)
    monkeypatch.setattr(resemblance, "HUBS", 1)
    compared, verified = [], resemblance.verified

    def noted(placed, by, like):
        compared.append(placed.count())
        return verified(placed, by, like)

    monkeypatch.setattr(resemblance, "verified", noted)
    rng = random.Random(3)
    totals = []
    for size in (150, 300):
        words = [f"w{rng.randrange(10**9)}" for _ in range(18 * size + 100)]
        chain = [(i, " ".join(words[18 * i : 18 * i + 100]), "") for i in range(size)]
        found = resemblance.classes(frame(spark, chain), "doc_id", "text", resemblance.Likeness()).collect()
        assert all(r["component_id"] == r["doc_id"] for r in found)
        assert len(compared) == 2
        totals.append(sum(compared))
        compared.clear()
    assert totals[1] < 2.5 * totals[0]


@pytest.mark.parametrize("width", [1, 7, 1024])
def test_pairs_of_earlier_leaves_equal_a_plain_search(width):
    rng = np.random.default_rng(4)
    held = [set(rng.choice(60, rng.integers(0, 6), replace=False).tolist()) for _ in range(50)]
    pairs = sorted((leaf, row) for row, leaves in enumerate(held) for leaf in leaves)
    leaf, holder = np.array(pairs).T
    linked = rng.random((20, 50)) < 0.1
    found = vectors.counted_before(linked, 10, holder, leaf, width)
    for i, j in zip(*np.nonzero(linked)):
        assert found[i, j] == bool(held[10 + i] & held[j])
    assert not vectors.counted_before(linked, 10, holder[:0], leaf[:0], width).any()
