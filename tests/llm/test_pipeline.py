"""The corpus pipeline over small made-up tables."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, scratch_dir):
    rng = random.Random(8)
    rows = []
    for i in range(240):
        own = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(40)]
        rows.append((i, (" " if i % 6 else "### ").join(own), "en", f"s{i % 3}", 1))
    rows += [(1000 + i, rows[1][1], "en", "s0", 1) for i in range(5)] + [(2000, rows[1][1], None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id % 6 > 0 or doc_id >= 1000 as int) quality", "0 toxic").write.parquet(f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert not any(i % 6 == 0 for i in ids if i < 240), name
        if name == "near_duplicates":
            assert ids == {i for i in range(240) if i % 6}
    result = corpus_pipeline.run(spark, scratch_dir).collect()
    assert result and all(len(r.token_ids) == r.n_tokens for r in result)
