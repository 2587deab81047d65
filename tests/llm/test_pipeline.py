"""The whole pipeline on small tables that the test makes up."""

from __future__ import annotations

import corpus_pipeline

from .test_text_jobs import prose, words_of


def test_pipeline(spark, scratch_dir):
    # "villain" stands for a toxic word.
    texts = {i: prose(i, 80) for i in range(60)} | {i: prose(i, 80) + " villain" for i in range(100, 130)}
    texts |= {200: texts[0], 201: texts[1].replace("\n", " ").replace(texts[1].split()[70], "changed"), 202: prose(7000, 60), 203: None, 204: ""}
    spark.createDataFrame([(i, t, "en", ("a", "b", None)[i % 3], 1) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in texts if i < 130], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words_of(texts[202])[:20]))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/stage{k}")
        docs = spark.read.parquet(f"{scratch_dir}/stage{k}")
        assert docs.columns == (columns if k < 4 else [*columns, "copy"])
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(60))
    assert left[0] == left[1] == set(texts) - set(range(100, 130))
    assert clean | {202} <= left[2] and 201 not in left[2]
    assert left[3] == left[2] - {202} and left[4] <= left[3]
    assert corpus_pipeline.run(spark, scratch_dir).count() == docs.count()
