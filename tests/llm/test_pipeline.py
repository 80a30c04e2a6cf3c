"""The whole pipeline on a small corpus with known copies, repeats, leaks and toxic texts, all made up."""

from __future__ import annotations

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_out_what_it_should(spark, prose, tmp_path):
    texts = {i: prose(i, 60 + i % 40) for i in range(100, 500)}
    toxic = {i for i in texts if i % 10 == 0}
    texts |= {i: texts[i] + " what a grumpfo" for i in toxic}  # a made-up insult
    copies = {1000 + i: texts[i] for i in range(101, 140) if i not in toxic}
    item = prose(9999, 40)
    leaked = {2000 + k: f"{prose(5000 + k, 50)} {item} {prose(6000 + k, 50)}" for k in range(1)}
    repeated = prose(7777, 60)
    repeats = {3000 + k: f"{prose(8000 + k, 50)} {repeated}" for k in range(3)}
    rows = [(i, t, "aa", None, len(t)) for i, t in (texts | copies | leaked | repeats).items()] + [(9000, None, None, None, None)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {i for i, *_ in rows}
    gone = [toxic, set(copies), set(), set(leaked)]
    for (_, stage), out in zip(corpus_pipeline.STAGES[:-1], gone, strict=True):
        docs = stage(spark, docs, folder)
        kept -= out
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in docs.select("doc_id").collect()} == kept
    assert docs.where(docs.text.contains(repeated)).count() == 1
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept
