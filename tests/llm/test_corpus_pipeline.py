"""The whole pipeline on a small table, with odd rows and planted cases."""

import os

import pytest

from tests.conftest import data_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, name):
    folder = data_dir(name)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 0.5 * counts[0]


def test_run_returns_tokens(spark):
    result = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert {"doc_id", "n_tokens", "ids", "text"} <= set(result.columns) and result.count() > 100


def test_leaks_take_no_clean_document_along(spark, scratch_dir):
    """Made-up texts whose ids are missing or repeated."""
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, item, 1), (None, "clean without id", 2), (7, f"see {item}", 3), (7, "clean with the same id", 4),
            (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir)
    assert {tuple(r) for r in left.collect()} == {rows[1], rows[3], rows[4]}
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan  # texts stay where they are


def test_tokens_replace_columns_of_their_name(spark):
    docs = spark.createDataFrame([(1, "some text", "x", 0)], "doc_id long, text string, ids string, n_tokens int")
    row = corpus_pipeline.tokenize(spark, docs, "").first()
    assert sorted(row.asDict()) == ["doc_id", "ids", "n_tokens", "text"] and row.n_tokens == len(row.ids) > 0
