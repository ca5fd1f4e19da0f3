"""The pipeline over a small table with odd rows."""

import corpus_pipeline

WORDS = [f"w{i}" for i in range(60)]


def test_every_stage_takes_effect_and_keeps_other_columns(spark, scratch):
    # Made-up documents; the third repeats the second, the fourth is a benchmark item.
    text = lambda k: " ".join(f"{w}x{k}" for w in WORDS)
    rows = [
        (0, "too short", "en", "s", 9, "a"), (1, text(1) + " n@shop.test", None, None, None, "b"), (2, text(1) + " n@shop.test", "en", "s", 1, "c"),
        (3, text(3), "en", "s", 1, "d"), (4, None, None, None, None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", text(3))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = corpus_pipeline.table(spark, scratch, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "test")
    assert [tuple(r) for r in docs.collect()] == [(1, text(1) + " [EMAIL]", None, None, len(text(1)) + 8, "b")]
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert [(r["doc_id"], len(r["token_ids"]) > 60) for r in tokens] == [(1, True)]
