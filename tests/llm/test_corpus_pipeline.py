"""The corpus pipeline on small documents made up for the test, with odd and repeated rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "un")]


def test_stages_remove_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n=40: " ".join(rng.choices(WORDS, k=n))
    clean = [(i, text()) for i in range(200)]
    # "zwx..." stands for insults.
    toxic = [(i, f"{text(20)} zwx{rng.choice(WORDS)} zwx{rng.choice(WORDS)} {text(20)}") for i in range(200, 300)]
    question = text(25)
    leaked = [(300, f"{text()} {question} {text()}"), (None, f"{text()} {question}")]
    copies = [(400 + i, f"{clean[i][1]} end") for i in range(20)] + clean[:5] + [(None, clean[7][1])]
    odd = [(500, None), (501, ""), (501, ""), (None, None), (5, text())]
    rows = [(i, t, None if n % 7 == 0 else "ab"[n % 2], "x") for n, (i, t) in enumerate(clean + toxic + leaked + copies + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    labels = [(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{n}")
        docs = spark.read.parquet(f"{tmp_path}/stage{n}")
        kept[name] = docs.collect()
    texts = {name: [r.text for r in rows] for name, rows in kept.items()}
    assert not any("zwx" in (t or "") for t in texts["toxicity"]) and len(kept["toxicity"]) == len(rows) - 100
    # One of each group of copies stays, and one of each repeated row.
    assert sorted((t or "").removesuffix(" end") for t in texts["near copies"]) == sorted(
        [t for _, t in clean] + [t for _, t in leaked] + ["", "", "", odd[-1][1]]
    )
    assert len(kept["benchmark passages"]) == len(kept["near copies"]) - 2
    assert set(texts["source mix"]) <= set(texts["benchmark passages"]) and len(kept["source mix"]) > len(kept["benchmark passages"])
    assert len(kept["shards"]) == len(kept["source mix"]) and {r.shard for r in kept["shards"]} <= set(range(40))


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    # Names that the stages might use themselves, and one with a dot.
    names = ["_key", "key", "row", "_toxic", "_size", "_cell", "_row", "_first", "_source", "_bucket", "_part", "copies", "cut", "a.b"]
    rows = [(i, f"text number {i} " + "word " * i, "s", *[f"{n} {i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", "a question")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns[: len(docs.columns)] == docs.columns
        assert {tuple(r)[: len(docs.columns)] for r in found.collect()} == set(rows)


def test_mix_takes_no_document_more_often_than_its_limit(spark):
    # The only small source reaches its limit of twice its size; most of its documents have no words.
    rows = [(i, "" if i % 5 else "one word", "a") for i in range(300)] + [(1000 + i, "many words " * 50, "b") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert {taken[i] for i in range(300)} == {2}


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
