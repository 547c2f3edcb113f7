"""Integration tests for the corpus pipeline. The secret token in the test data is fake."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spintally.llm.__main__ import QUERIES, main
from spintally.llm.tables import read_corpus
from spintally.scratch import materialize
from tests.llm.support import generate_text, write_corpus
from tests.support import assert_rows, rows_of


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts = {
        doc_id: f"{generate_text(doc_id, 80, 200)}{' quexit' * (doc_id < 40)}"
        for doc_id in range(200)
    }
    benchmark_text = generate_text("item", 30, 200)
    texts |= {
        200: texts[50],
        201: f"{texts[51]} ba",
        202: f"{generate_text(202, 80, 200)} {benchmark_text}",
        203: None,
        204: "",
    }
    texts[205] = "ba token=madeup123 da"
    labels = [(doc_id, 1, int(doc_id < 40)) for doc_id in range(200)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), (60, texts[60])],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs_df = read_corpus(spark, data_dir, "documents").withColumns(
        dict.fromkeys(["doc", "score", "text_key"], lit(7))
    )
    expected_dtypes, remaining_ids = docs_df.dtypes, Counter([*texts, 60])
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(40), [60, 200, 201], [202], []]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        remaining_ids -= Counter(removed_ids)
        assert (
            docs_df.dtypes == expected_dtypes
            and Counter(doc_id for (doc_id,) in rows_of(docs_df.select("doc_id")))
            == remaining_ids
        )

    assert_rows(
        docs_df.filter("doc_id = 205").select("text", "n_chars"),
        [("ba [REDACTED] da", 16)],
    )
    assert_rows(
        corpus_pipeline.pack(spark, docs_df, data_dir).select("doc_id"),
        [(doc_id,) for doc_id in remaining_ids],
    )


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_query_result_to_new_directory(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[(1, "https://example.net/fr/")])
    main(["url_verdicts", "--data-dir", data_dir, "--output", f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(1, "example.net", "/fr/", "net/fr/", "block")],
    )
