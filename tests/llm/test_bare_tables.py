"""Run every corpus query on empty tables and on single-row tables where only the ID is non-null."""

import pytest

import corpus_pipeline
from heedwise.cli import main
from heedwise.llm import queries
from heedwise.queries.catalog import discover_queries
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import write_parquet

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
ROW_DROPPING_QUERIES = [
    queries.nearest_vectors,
    queries.vector_clusters,
    queries.source_divergences,
    corpus_pipeline.run,
]


@pytest.mark.usefixtures("not_installed")
@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize(
    "query", [*discover_queries(queries).values(), corpus_pipeline.run]
)
def test_queries_handle_empty_and_id_only_tables(spark, tmp_path, query, rows):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            tmp_path / f"{name}.parquet", schema, [{schema.split()[0]: 0}] * rows
        )
    assert len(query(spark, str(tmp_path)).collect()) == (
        0 if query in ROW_DROPPING_QUERIES else rows
    )


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    assert (
        main(
            ["query", "document_secrets", "--data-dir", str(tmp_path)],
            {},
            discover_queries(queries),
        )
        == 1
    )
    assert "documents.parquet does not exist" in capsys.readouterr().err
