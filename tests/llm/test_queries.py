"""Test the corpus queries and pipeline on sample tables with synthetic edge-case rows, and on empty tables."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_table
from tests.llm.corpus import split
from tests.llm.test_repeats import reference_repeats
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.frames import read_table, stored

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "A short ITEM?", "source": "é"},
    ],
    "pages": [
        {"page_id": -1},
        {"page_id": -2},
        *({"page_id": -n, "html": "<p>again" * 20} for n in (3, 4, 5)),
    ],
    "benchmark": [{"item_id": -1}, {"item_id": -2, "text": "short item"}],
    "labels": [{"doc_id": -1, "toxic": 0}, {"doc_id": -2}],
    "embeddings": [{"vec_id": -1}],
}
STATEMENTS = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS,
}
QUERIES = [
    *STATEMENTS,
    corpus_pipeline.run,
    queries.shared_passages,
    queries.toxicity_scores,
    queries.shuffled_shards,
    queries.near_duplicate_embeddings,
    queries.exact_repeats,
    queries.source_mix,
    queries.page_texts,
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd corpus")
    empty_dir = tmp_path_factory.mktemp("empty corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)]),
            edge_case_dir / f"{name}.parquet",
        )
        pq.write_table(sample.schema.empty_table(), empty_dir / f"{name}.parquet")
    return {"odd": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(spark, folders):
    """Return a future per query and dataset. Queries run concurrently because small jobs leave most cores idle."""

    def run_query(query, folder):
        return query(spark, folder).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (query, name): pool.submit(run_query, query, folder)
            for name, folder in folders.items()
            for query in QUERIES
        }


@pytest.fixture(scope="module")
def texts(folders):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folders['odd']}/documents.parquet").to_pylist()
    }


def run_sql(folder: str, statement: str, documents: pa.Table | None = None) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        if documents is not None:
            connection.register("documents", documents)
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folders, query):
    assert_same_table(
        results[query, "odd"].result(), run_sql(folders["odd"], STATEMENTS[query])
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_same_schema(results, query):
    populated, empty = (results[query, name].result() for name in ("odd", "empty"))
    assert populated.num_rows > 0 == empty.num_rows
    assert (empty.schema.names, empty.schema.types) == (
        populated.schema.names,
        populated.schema.types,
    )


def test_exact_repeats_digests_match_brute_force(results, texts):
    actual = {
        tuple(row.values())
        for row in results[queries.exact_repeats, "odd"].result().to_pylist()
    }
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    assert actual == {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            span_count,
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, span_count in reference_repeats(
            list(texts.items()), 400
        )
    }


def test_sizes_and_checksums_cover_full_text(results, texts):
    for row in results[queries.shuffled_shards, "odd"].result().to_pylist():
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(content) + 8, crc32(content))
    mix = results[queries.source_mix, "odd"].result().to_pylist()
    assert {row["doc_id"]: row["size"] for row in mix} == {
        doc_id: len(split(text)) for doc_id, text in texts.items()
    }


def test_each_stage_processes_previous_stage_output(spark, folders):
    folder = folders["odd"]
    docs_df = read_table(spark, folder, "documents")
    stage_dfs = [docs_df.union(docs_df.filter("doc_id between 0 and 9"))]
    for _, stage in corpus_pipeline.CLEANING_STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        df.toArrow() for df in stage_dfs
    )

    def count_ids(table: pa.Table) -> Counter:
        return Counter(table["doc_id"].to_pylist())

    def count_words(table: pa.Table) -> int:
        return sum(len(split(text)) for text in table["text"].to_pylist())

    assert count_ids(non_toxic) <= count_ids(raw)
    dedup_sql = (
        f"FROM ({queries_sql.NEAR_DUPLICATE_DOCUMENTS}) WHERE doc_id = component_id"
    )
    assert count_ids(deduplicated) == count_ids(
        run_sql(
            folder, dedup_sql, non_toxic.group_by(non_toxic.column_names).aggregate([])
        )
    )
    decontamination_sql = (
        f"FROM ({queries_sql.BENCHMARK_CONTAMINATION}) WHERE NOT contaminated"
    )
    assert (
        count_ids(deduplicated)
        > count_ids(decontaminated)
        == count_ids(run_sql(folder, decontamination_sql, deduplicated))
    )
    assert (
        set(count_ids(mixed)) < set(count_ids(decontaminated))
        and 1 < max(count_ids(mixed).values()) <= 3
    )
    assert count_words(mixed) == pytest.approx(count_words(decontaminated), abs=11)
    assert count_ids(sharded) == count_ids(mixed)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in labelled_df.collect()
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
