"""The corpus pipeline from documents to packed sequences, on small tables made up here."""

import numpy as np

import corpus_pipeline

DOCUMENTS, LABELS = "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"


def run(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_copies_go_and_whole_documents_stay(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["one", "two", "six", "ten", "red", "sea"], 60)) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", None]
    pieces = run(spark, tmp_path, [(i, t, "en", "web", 0) for i, t in enumerate(texts)], [(0, 1, 0), (3, None, None)])
    kept = {r["doc_id"] for r in pieces}
    assert len(kept & {0, 12}) <= 1 and len(kept & {1, 13}) <= 1 and len(kept) >= 10
    assert all(len(r["ids"]) == 4 * r["length"] for r in pieces)


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
