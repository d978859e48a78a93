"""Every stage of the corpus pipeline keeps documents whose doc_id is null or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_tell_rows_without_a_unique_id_apart(spark, tmp_path):
    # Made-up texts: all differ, but for one near-duplicate pair without ids.
    texts = [" ".join(f"w{i}-{k}" for k in range(30)) for i in range(12)]
    ids = [1, 2, 3, 4, 5, 5, 5, None, None, None, 6, 7]
    rows = [*zip(ids, texts, ["a"] * 12, strict=True), (None, texts[8], "a")]
    spark.createDataFrame([(1, 5)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    want = Counter((i, t) for i, t, _ in rows)
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        if name == "near-duplicates":
            want[None, texts[8]] = 1
        if name == "benchmark decontamination":
            del want[1, texts[0]]
        assert Counter((r.doc_id, r.text) for r in docs.collect()) == want, name


def test_odd_texts_clashing_columns_and_an_empty_table(spark, tmp_path):
    names = ["row_key", "shard", "slot", "copies", "kept", "size", "id", "score", "_score_words", "n", "item", "rank"]
    texts = [None, "", " ", "word", "long " * 200_000, " ".join(f"w{k}" for k in range(40))]
    rows = [(i, t, None if i == 3 else "a", *names) for i, t in enumerate(texts)]
    spark.createDataFrame([(5, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{c} string" for c in names)]))
    for table in (docs, docs.limit(0)):
        count = table.count()
        for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
            folder = f"{tmp_path}/{count}-{k}"
            stage(spark, table, str(tmp_path)).write.parquet(folder)
            table = spark.read.parquet(folder)
            assert set(docs.columns) <= set(table.columns), name
            others = [c for c in names if c not in ("shard", "slot")]
            assert {tuple(r) for r in table.select(others).distinct().collect()} == ({tuple(others)} if count else set()), name
