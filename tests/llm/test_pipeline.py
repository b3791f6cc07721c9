import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.store import keep


def test_stages_pass_on_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, odd))
        counts.append(docs.count())
        if name != "pieces":
            assert docs.columns == columns
    assert sorted(counts, reverse=True) == counts and counts[-1] > counts[0] / 2
    assert docs.filter("not restored").isEmpty()


@pytest.mark.parametrize("empty", [False, True])
def test_whole_run_with_clashing_columns_and_without_rows(spark, odd, scratch, empty):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name in ("doc", "_doc", "repeated", "compared", "id", "sketch"):
        docs = docs.withColumn(name, F.lit("kept"))
    (docs.limit(0) if empty else docs).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    out = corpus_pipeline.run(spark, scratch)
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
    assert out.isEmpty() == empty and out.filter("not restored").isEmpty()
