"""The stages from raw documents to packed sequences, on small made-up rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_without_language_labels_only_texts_without_letters_go(spark):
    texts = ["the dog and the cat", "der hund", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "web") for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.select_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_near_copies_are_told_apart_by_row(spark):
    one, two = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    repeated = [(1, one), (1, one), (1, one), (2, two)]
    shared_id = [(1, one), (2, one), (2, two)]
    for rows in (repeated, shared_id):
        docs = spark.createDataFrame([(i, t, None, "web") for i, t in rows], SCHEMA)
        kept = corpus_pipeline.drop_copies(spark, docs, "")
        assert sorted(r.text for r in kept.collect()) == [one, two]
        assert docs.columns == kept.columns


def test_texts_in_no_learned_language_go(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text", "lang", "source")
    # Made-up texts in Russian and Polish, and letters without a meaning.
    strange = ["русский язык является одним из восточнославянских языков " * 12, "należy do grupy języków zachodniosłowiańskich " * 15, "qxz vkjw zzgq xwvk " * 40]
    more = spark.createDataFrame([(-1 - i, t, None, "web") for i, t in enumerate(strange)], SCHEMA)
    kept = corpus_pipeline.select_languages(spark, docs.unionByName(more), "")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()}


def test_rows_without_a_doc_id_are_judged_like_all_others(spark, scratch_dir):
    texts = [" ".join(f"{chr(97 + i)}{k}" for k in range(10 + i)) for i in range(12)]
    ids = [None if i % 3 == 0 else 2**60 + i for i in range(12)]
    spark.createDataFrame([(i, t, None, "web") for i, t in zip(ids, texts)], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    table = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for stage in (corpus_pipeline.select_quality, corpus_pipeline.select_languages, corpus_pipeline.drop_copies):
        table = stage(spark, table, scratch_dir)
        assert sorted(r.text for r in table.collect()) == texts
    packed = corpus_pipeline.pack_sequences(spark, table, scratch_dir).collect()
    assert sorted(r.doc_id or 0 for r in packed) == sorted(i or 0 for i in ids)
    mixed = corpus_pipeline.mix_documents(spark, table, scratch_dir).collect()
    words = sum(len(r.text.split()) for r in mixed)
    assert abs(words - 1.5 * sum(len(t.split()) for t in texts)) <= 10


def test_the_whole_chain(spark, data_root, scratch_dir):
    """Corpus rows with more columns, some named like the stages' own, and some rows twice."""
    small = data_root / "sf0.001"
    docs = spark.read.parquet(str(small / "documents.parquet")).selectExpr("*", "1 AS row", "'x' AS _row", "2 AS source_size")
    docs.unionByName(docs.limit(9)).coalesce(1).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(str(small / "labels.parquet")).write.parquet(f"{scratch_dir}/labels.parquet")
    table = docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, scratch_dir)
        assert table.columns == docs.columns and 0 < table.count()
    packed = corpus_pipeline.run(spark, scratch_dir)
    fill = packed.groupBy("sequence_id").sum("length").collect()
    assert len(fill) <= 1 + 1.05 * sum(r[1] for r in fill) / 2048


def test_an_empty_table_stays_empty(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
