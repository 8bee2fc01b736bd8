"""The corpus pipeline from documents to shards."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*documents.columns, "shard", "slot"]
    rows = out.select(*documents.columns).join(documents, documents.columns, "left_semi")
    assert rows.count() == out.count() > 700
    assert out.join(labels, "doc_id").where("quality = 0").count() <= 2
    sizes = [r[1] for r in out.groupBy("shard").sum("n_chars").collect()]
    assert len(sizes) == 16 and max(sizes) < 1.3 * min(sizes)
    # Every shard has a bit of every large source.
    assert out.where("source = 'src0'").select("shard").distinct().count() > 8


def test_odd_rows_and_clashing_columns(spark, data_dir, scratch):
    """Columns named like those of the stages, nulls, repeated rows and texts of any length."""
    folder = os.path.join(data_dir, "sf0.01")
    names = ["mix", "place", "placed", "shard", "slot", "Quality_Score", "benchmark_passages", "quality", "row", "own_mix", "key"]
    some = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 300")
    odd = some.limit(3).select(
        F.lit(9001).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang",
        F.lit(None).cast("string").alias("source"), "n_chars",
    )
    docs = some.union(odd).union(some.where("doc_id < 20")).select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    docs.write.parquet(f"{scratch}/documents.parquet")
    for table in "labels", "benchmark":
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "shard_", "slot_"]
    rows = out.collect()
    assert len(rows) > 150 and len({r.doc_id for r in rows if r.text}) == len([r for r in rows if r.text])
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_empty_tables(spark, data_dir, scratch):
    for table in "documents", "labels", "benchmark":
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
