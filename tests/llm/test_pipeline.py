"""The whole pipeline, stage by stage, on the small tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_encodes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == columns
        left = docs.count()
        assert 0.5 * rows < left < rows, name
        rows = left
    assert corpus_pipeline.run(spark, folder).where("exact and n_pieces > 0").count() == rows


def test_only_the_contaminated_text_of_a_doc_id_goes(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, "one text"), (None, "another"), (None, None), (5, "a third"), (6, "")]
    docs = spark.createDataFrame([*clean, (None, f"see {passage}"), (5, passage), (5, passage)], "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, clean))


def test_stages_return_the_documents_own_columns(spark, tmp_path):
    lines = "\n".join(f"line {i} of a plain text" for i in range(5))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, lines, 0.25, 7, "kept"), (2, lines + "\nlast", 0.5, 8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, n_removed int, own string")
    assert sorted(corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).collect()) == sorted(docs.collect())
    got = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).drop("n_chars")
    assert sorted(map(tuple, got.collect())) == [rows[0], (2, "last", *rows[1][2:])]
