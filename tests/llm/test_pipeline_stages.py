"""Stages of the corpus pipeline on documents made up for the tests, with columns named like those that the stages use."""

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, source string, id int, at string, ratio double, times int, copy int, kept string, row int"


def test_stages_keep_all_columns_whatever_their_names(spark, tmp_path):
    prose = [" ".join(f"word{(i * 7 + j) % 90}" for j in range(40)) for i in range(12)]
    texts = [*prose, prose[0], None, None, ""]
    rows = [(i, text, "ab"[i % 2], 7, "x", 0.5, 3, 4, "no", 9) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))

    civil = stages.keep_civil(spark, docs, str(tmp_path))
    assert civil.columns == docs.columns and set(civil.collect()) <= set(docs.collect())
    single = stages.keep_one_of_equal(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted(r["doc_id"] for r in single.collect()) == [*range(1, 13), 15]  # of equal texts the largest id stays
    mixed = stages.mix(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
