"""Classifiers on held-out texts, decontamination and mixing against plain versions, WARC round trips."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import decontaminate, language, mixing, quality, toxicity, warc
from cohortlake.llm.samples import balanced_sample
from cohortlake.llm.text import flat

# Made-up vocabularies that stand for languages and for toxic words.
TONGUES = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["krzak", "szept", "chmura", "żółć"], "cc": ["ngoma", "mbali", "watu", "njia"]}
TOXIC = ["zzgrub", "vexnarl", "quorgh"]


def held_out(doc_id: int, folds: int, held: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == held


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up labelled documents, with odd rows at the end."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(900):
        lang = rng.choice(sorted(TONGUES))
        words = [rng.choice(TONGUES[lang]) + rng.choice(["", "a", "en", "is"]) for _ in range(rng.randrange(20, 80))]
        good, toxic = rng.random() < 0.8, rng.random() < 0.3
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(TOXIC)
            words[rng.randrange(len(words))] = rng.choice(TOXIC)
        if not good:
            words = [w.upper() + "!!##" for w in words]
        lines = [" ".join(words[j : j + 12]) for j in range(0, len(words), 12)]
        docs.append((i, "\n".join(lines), lang, f"s{i % 3}"))
        labels.append((i, int(good), int(toxic)))
    docs += [(900, None, "aa", None), (901, "", None, "s0"), (902, "123 456 !!", "bb", "s1"), (None, "lorem ipsum", "aa", "s1")]
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels + [(5, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_languages_of_held_out_texts(spark, folder):
    found = language.document_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id"
    ).collect()
    assert all(r.held_out == held_out(r.doc_id, 3, 1) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in unseen) > 0.98 * len(unseen)
    assert {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id >= 900} == {
        900: ("und", 0.0), 901: ("und", 0.0), 902: ("und", 0.0)
    }


@pytest.mark.parametrize("job, label, folds, held", [
    (quality.document_quality, "quality", 5, 0), (toxicity.document_toxicity, "toxic", 3, 1),
])
def test_labels_of_held_out_texts(spark, folder, job, label, folds, held):
    found = job(spark, folder)
    assert found.count() == 904 and found.where("score is null or score < 0 or score > 1").isEmpty()
    rows = found.join(spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null"), "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    assert all(r.held_out == held_out(r.doc_id, folds, held) for r in rows)
    assert sum(r.predicted == r[label] for r in unseen) > 0.95 * len(unseen)


def test_classifiers_without_labels(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(20)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r[0] for r in quality.score_quality(docs, quality.train(docs, labels), []).collect()} <= {0.5}
    assert {r[0] for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels), []).collect()} == {0.5}
    model = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, model, []).collect()} == {"und"}


def test_contamination_equals_a_plain_search(spark, tmp_path):
    rng = random.Random(9)
    words = ["the", "of", *[f"w{i}" for i in range(30)], "Écu"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, some(rng.choice([3, 9, 10, 25]))) for i in range(25)] + [(3, None), (30, "?!"), (31, "the of"), (31, "the of")]
    docs = [(i, f"{some(30)}, {rng.choice(items)[1]}! {some(9)}") for i in range(80)] + [(90, None), (91, ""), (92, "of THE-of")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for key, text in docs:
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            item_words = split(passage)
            size = min(10, len(item_words))
            windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
            for i in range(len(own) - size + 1) if size else ():
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[key] = (len(own), len(hit), len(found), digest, bool(hit))
    rows = decontaminate.benchmark_contamination(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected
    # The same items in several blocks give the same hits.
    whole, parts = (
        decontaminate.find_items(
            spark.read.parquet(f"{tmp_path}/documents.parquet"), spark.read.parquet(f"{tmp_path}/benchmark.parquet"),
            ["doc_id"], block_items=most,
        ).orderBy("doc_id").collect() for most in (1000, 10)
    )
    assert whole == parts


def test_timetable_keeps_every_source_within_a_block():
    for shares in ([1], [500, 300, 200], [7, 1, 1, 1], [333, 333, 334], [1] * 10 + [90]):
        cycle, served = sum(shares), [0] * len(shares)
        for slot, row in enumerate(mixing.timetable(shares), 1):
            assert row[3] <= row[5] < row[4]
            served[row[0]] += 1
            assert all(abs(served[i] - slot * shares[i] / cycle) < 1 for i in range(len(shares)))


def test_mix_keeps_all_rows_and_windows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {name: F.lit("clash") for name in ("slot", "_from", "_size", "_run", "row", "meta.url", "a`b")}
    )
    assert set(mixing.mix_sources(docs).columns) == {*docs.columns, "shard", "release", "deadline", "start"}
    mixed = mixing.mix_sources(docs, {"s0": 3, "s1": 1}, block_bytes=500, cycle=20, run_rows=50).cache()
    assert mixed.count() == docs.count()
    assert mixed.where("slot < release or slot >= deadline").isEmpty()
    early = {r[0]: r[1] for r in mixed.where("slot < 60").groupBy("source").agg(F.countDistinct("slot")).collect()}
    assert early["s0"] > 2 * early["s1"]
    assert mixing.mix_sources(docs.where("false")).count() == 0


@pytest.mark.parametrize("small", [200_000, 5000])
def test_mix_schedules_thousands_of_sources_by_exact_weight(spark, monkeypatch, small):
    monkeypatch.setattr(mixing, "SMALL", small)
    docs = spark.range(12_000).selectExpr(
        "id doc_id", "nullif(concat('site', id % 1500), 'site7') source", "repeat('x', 100) text"
    )
    weights = {None if i == 7 else f"site{i}": 3.0 if i % 2 else 1.0 for i in range(1500)}
    mixed = mixing.mix_sources(docs, weights, block_bytes=100).collect()
    assert len(mixed) == 12_000 and len({r.slot for r in mixed}) == 12_000
    placed = {}
    for r in mixed:
        share = weights[r.source] / sum(weights.values())
        block = r.start // 100
        assert block / share - 1.01 < r.release <= r.slot < r.deadline < (block + 1) / share + 1.01
        placed.setdefault(r.source, []).append(r.slot)
    early = [sum(slot < 3000 for slot in placed[s]) for s in weights]
    assert all(abs(n - 3000 * w / sum(weights.values())) < 1.01 for n, w in zip(early, weights.values()))


def test_blocks_grow_with_the_corpus(spark):
    docs = spark.range(500).selectExpr("id doc_id", "concat('s', id % 3) source", "repeat('x', 1000) text")
    slots = mixing.mix_sources(docs, block_bytes=10, most_blocks=20).select("slot").distinct().count()
    assert 15 < slots <= 23


def test_every_language_is_learned(spark):
    texts = spark.range(2400).selectExpr("repeat(concat('w', id % 1200, ' '), 3) text", "concat('l', id % 1200) lang")
    assert balanced_sample(texts, "lang", ["text"], 2).select("lang").distinct().count() == 1200


def test_archives_are_closed_by_size_and_gaps_are_errors(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    pages = [(i, "u", rng.randbytes(3000).hex()) for i in range(40)] + [(99, "u", rng.randbytes(30000).hex())]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(table, f"{tmp_path}/a", archive_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "a").rglob("part-*")]
    assert len(sizes) > 8 and sorted(sizes)[-2] <= 20_100
    table.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.page_archive(spark, str(tmp_path)).collect()}
    assert found == {i: (len(t), hashlib.sha256(t.encode()).hexdigest()) for i, _, t in pages}

    def damaged(member: bytes) -> bytes:  # deliberately corrupted, as a faulty disk would
        return member[:30] + bytes([member[30] ^ 255]) + member[31:]

    records = b"".join(damaged(warc.gzip_member(warc.make_record(i, "u", b"x", "", None, "2024"))) for i in range(2))
    monkeypatch.setattr(warc, "write_archives", lambda pages, path: (pages.sparkSession.createDataFrame(
        [(records.decode("latin-1"),)], "value string").write.text(path)))
    with pytest.raises(Exception, match="damaged archive"):
        warc.page_archive(spark, str(tmp_path)).collect()


def test_a_record_with_a_very_long_url_is_read():
    url = "http://a/" + "x" * (3 << 20)
    record = warc.gzip_member(warc.make_record(1, url, b"text", "", None, "2024-01-01T00:00:00Z")) + b"\0"
    assert [(r[2], r[3].get("warc-target-uri")) for r in warc.salvage(memoryview(record))] == [(None, url)]


def test_archives_round_trip_and_salvage(spark, tmp_path):
    big = "<p>é</p>" * 50
    pages = [(4, "http://a", big), (2, "http://b\r\nX: y", big), (9, None, big), (5, "u", "tiny"), (6, "u", "tiny"), (7, "u", None), (None, "u", big)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/a")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(found) == 7 and all(r.error is None for r in found.values())
    assert {k for k, r in found.items() if r.record_type == "revisit"} == {"urn:page:4", "urn:page:9", "urn:page:"}
    assert found["urn:page:9"].refers_to == "urn:page:2" and found["urn:page:9"].payload_bytes == len(big.encode())
    assert found["urn:page:2"].payload.decode() == big

    records = [warc.make_record(i, "u", b"payload %d" % i, "", None, "2024-01-01T00:00:00Z") for i in range(6)]
    members = [warc.gzip_member(r) + b"\0" for r in records]
    # Deliberately corrupted: a flipped byte, a cut member, text between records, a broken plain record.
    members[1] = members[1][:40] + bytes([members[1][40] ^ 255]) + members[1][41:]
    members[3] = members[3][:50]
    content = b"".join(members[:5]) + b"noise" + records[5].replace(b"payload 5", b"PAYLOAD 5") + records[0]
    rows = list(warc.salvage(memoryview(content)))
    assert [r[3].get("warc-record-id", "gap") for r in rows] == [
        "<urn:page:0>", "gap", "<urn:page:2>", "gap", "<urn:page:4>", "gap", "<urn:page:0>"
    ]
    gaps = [(r[0], r[1]) for r in rows if r[2]]
    assert gaps[0] == (len(members[0]), len(members[1])) and gaps[1][1] == 50


def test_toxicity_windows_equal_a_plain_version_and_copies_count_once():
    rng = random.Random(12)
    # Made-up texts, among them empty ones, copies and a word that is longer than a window.
    texts = ["", "  ", "a", "x" * 300 + " b c d", *[" ".join(rng.choice("abcdefgh") * 2 for _ in range(n)) for n in (3, 4, 50, 51)]]
    texts += texts[-2:]
    data, bounds = flat(pa.array(texts))
    starts, ends, first = toxicity.windows(data, bounds)
    whole = data.tobytes().decode()
    for i, text in enumerate(texts):
        own, words = [whole[a:b] for a, b in zip(starts[first[i] : first[i + 1]], ends[first[i] : first[i + 1]])], text.split()
        groups = [" ".join(words[j : j + 3]) for j in range(0, len(words), 3)]
        assert own == [g[j : j + 128] for g in groups for j in range(0, len(g), 128)]
    # A text and its copy count once.
    once = toxicity.usage(pa.table({"text": ["p q r s t"]}))
    twice = toxicity.usage(pa.table({"text": ["p q r s t", "z", "p q r s t", "z"]}))
    inner = lambda u: {w: n for w, n in zip(u.names, u.n.tolist()) if w in (b"q", b"r", b"s")}
    assert inner(once) == inner(twice) == {b"q": 1, b"r": 1, b"s": 1}
