"""Test the corpus queries on sample tables and the pipeline on synthetic cases."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tellerlake.llm import queries, statements
from tellerlake.sources.scratch import materialize
from tests.llm.support import (
    documents,
    odd_rows,
    generate_text,
    records,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    shared_data_dir,
    collect_sorted_tuples,
)


def sample(table: str) -> list[dict]:
    return pq.read_table(f"{shared_data_dir('sf0.01')}/{table}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, statements.TEXT_METRICS_SQL),
        (queries.benchmark_overlaps, statements.BENCHMARK_OVERLAPS_SQL),
    ],
    ids=["text_measures", "benchmark_overlaps"],
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                f"{shared_data_dir('sf0.01')}/{table}.parquet"
            ).create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    result = query(spark, shared_data_dir("sf0.01"))
    assert "Python" not in physical_plan(result)
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)


def test_sample_documents_have_only_pattern_based_secret_findings(spark):
    rows = records(queries.secret_findings(spark, shared_data_dir("sf0.01")))
    assert any(row["n_assign"] for row in rows)
    assert all(
        hashlib.sha256(row["spans"].encode()).hexdigest() == row["base_sha256"]
        for row in rows
    )


def test_shards_contain_all_documents_and_are_balanced(spark):
    rows = records(queries.shard_assignment(spark, shared_data_dir("sf0.01")))
    expected = [
        (doc["doc_id"], zlib.crc32(doc["text"].encode())) for doc in sample("documents")
    ]
    assert sorted((row["doc_id"], row["text_crc32"]) for row in rows) == expected
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    assert sizes == pytest.approx(dict.fromkeys(range(8), sizes.total() / 8), rel=0.05)


def test_archive_round_trip_preserves_payload_digests(spark):
    payloads = {page["page_id"]: page["html"].encode() for page in sample("pages")}
    assert collect_sorted_tuples(
        queries.archive_round_trip(spark, shared_data_dir("sf0.01"))
    ) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in payloads.items()
    ]


@pytest.fixture
def benchmark_dir(spark, tmp_path):
    benchmark_df = create_df(
        spark, "item_id long, text string", [(1, generate_text(20, "question"))]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_pipeline_stage_produces_expected_rows(spark, benchmark_dir):
    clean_rows = [(i, generate_text(100, i), "abc"[i % 3]) for i in range(90)]
    bad_rows = [
        (100, "spam " * 50, "a"),
        (101, generate_text(100, 1) + " more", "b"),
        (102, generate_text(100, 2), "c"),
    ]
    bad_rows.append(
        (103, f"{generate_text(50, 103)} {generate_text(20, 'question')}", "a")
    )
    docs = with_clashing_columns(
        documents(spark, [*clean_rows, *bad_rows, *odd_rows()])
    )
    columns, stage_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, benchmark_dir))
        stage_ids[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        )

    assert stage_ids["quality_rules"] == Counter(
        [*range(90), 101, 102, 103, 9004, 9005, 9005, 9005, 9006, None]
    )
    assert stage_ids["near_duplicates"] == stage_ids["quality_rules"] - Counter(
        [101, 102, 9005]
    )
    assert stage_ids["decontamination"] == stage_ids["near_duplicates"] - Counter([103])
    assert (
        set(stage_ids["source_mixing"]) < set(stage_ids["decontamination"])
        and stage_ids["source_mixing"][0] == 3
    )
    assert stage_ids["sharding"] == stage_ids["source_mixing"]
    assert docs.select("shard", "slot").distinct().count() == docs.count()


def test_pipeline_handles_empty_corpus(spark, benchmark_dir):
    documents(spark, []).write.parquet(f"{benchmark_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, benchmark_dir).count() == 0


def test_secret_finding_spans_cover_full_matches(spark, tmp_path):
    # These credentials are synthetic test data.
    texts = ["😀 Token = 'sixsix' secret=short", "api_key:" + "a" * 24, None]
    documents(spark, [(i, text, "s") for i, text in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 1, 0, "assign:2:17"),
        (1, 1, 1, "assign:0:32,hex:8:32"),
        (2, 0, 0, ""),
    ]
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert collect_sorted_tuples(
        findings_df, "doc_id", "n_assign", "n_hex", "spans", "base_sha256"
    ) == [(*row, hashlib.sha256(row[-1].encode()).hexdigest()) for row in expected]
