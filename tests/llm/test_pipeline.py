"""The stages together on a small table set."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_documents_and_pack_them(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept, count = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= count, name
        count = kept.count()
    assert kept.select("text").distinct().count() == count
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()
    assert all(r.n == 2048 for r in fill[:-1])


def test_stages_take_odd_documents(spark, sf0001):
    rows = [(None, None, None, None, None), (1, "", "en", None, 0), (2, None, None, "web", None), (2, None, None, "web", None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd, odd.limit(0)):
            assert stage(spark, docs, sf0001).columns == odd.columns
            stage(spark, docs, sf0001).count()
