"""The corpus pipeline: every stage takes effect, and its columns stay."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "eno", "iru", "ost")]


def test_pipeline_of_a_small_corpus(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: "\n".join(" ".join(rng.choice(WORDS) for _ in range(12)) for _ in range(n))
    docs = [[i, text(8), "en", f"s{i % 2}", "x"] for i in range(300)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(300)]
    for i in range(0, 300, 4):  # junk, marked as such
        docs[i][1] = "\n".join("$$$ !!! BUY #%d ### >>>" % rng.randrange(99) for _ in range(9))
    passage, leak = " ".join(rng.choice(WORDS) for _ in range(40)), " ".join(rng.choice(WORDS) for _ in range(12))
    docs[2][1] = docs[1][1]  # an exact copy
    for i in (5, 6):
        docs[i][1] += "\n" + passage
    docs[9][1] += "\n" + leak
    docs += [[900, None, None, None, None]]
    columns = "doc_id long, text string, lang string, source string, `meta.url` string"
    spark.createDataFrame([tuple(d) for d in docs], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = {i for i in range(300) if i % 4} - {2, 9}
    assert set(mixed) - {900} == good
    assert passage in mixed[5].text and passage not in mixed[6].text and mixed[6].text.startswith(docs[6][1][:90])
    assert mixed[1]["meta.url"] == "x" and {"slot", "shard"} <= set(mixed[1].asDict())
