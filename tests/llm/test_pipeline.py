"""End-to-end tests for the pipeline from raw documents to a training mix."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import replace_random_words, generate_text, table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_input_docs(spark, path, rows):
    docs = table(spark, rows, DOCS_SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    benchmark_df = table(
        spark, [(1, generate_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return docs


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), "xx", "web") for doc_id in range(10, 30)
    ]
    clean_rows += [
        (30, generate_text(30, 20_000), None, "web"),
        (None, generate_text("no id", 100), "xx", "web"),
    ]
    dirty_rows = [
        (1, None, None, None),
        (2, "12 34 !!", "xx", "web"),
        (3, generate_text(10, 100), "xx", "web"),
        clean_rows[5],
        (40, replace_random_words(generate_text(11, 100), 0, 1), "xx", "web"),
        (41, f"{generate_text(41, 50)} {generate_text('item', 20)}", "xx", "web"),
    ]
    docs = write_input_docs(spark, tmp_path, clean_rows + dirty_rows)
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    counts_by_id = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs.columns
    assert counts_by_id.keys() == {row[0] for row in clean_rows}
    assert set(counts_by_id.values()) <= {1, 2}


def test_handles_empty_corpus(spark, tmp_path):
    write_input_docs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
