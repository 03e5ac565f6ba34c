"""The stages one after another on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from burnbook.llm.storage import stored
from tests.llm.texts import prose


def test_stages_act_and_keep_clean_documents(spark, tmp_path):
    leak = " ".join(prose(900, 30))
    texts = {i: " ".join(prose(i, 90)) for i in range(1, 60)}
    texts |= {100: texts[1], 101: texts[2] + " end", 102: " ".join(prose(70, 50)) + " " + leak,
              103: "### $$$ && " * 40, 104: "too short", 105: None}
    for i in range(1, 40):
        texts[i] += "\nThis page was printed from our house"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert name == "packing" or docs.columns == columns
    clean = set(range(1, 60))
    assert left == [clean | {100, 101, 102}] * 2 + [clean | {102}] + [clean] * 2


def test_one_row_stays_of_repeated_rows_and_rows_without_an_id(spark):
    texts = [" ".join(prose(i, 60)) for i in range(4)]
    rows = [(3, texts[0]), (2, texts[0]), (2, texts[0]), (None, texts[0]), (5, texts[1]), (5, texts[1]),
            (None, texts[2]), (None, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=lambda r: texts.index(r[1])) == [
        (2, texts[0]), (5, texts[1]), (None, texts[2]), (7, texts[3])]


def test_whole_run(spark, tmp_path):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 40))) for i in range(5)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 5
