"""Test the built-in queries on a generated corpus against results computed without Spark."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, data_dir, collect_plan_metrics
from tests.conftest import create_isolated_session
from tests.llm.corpora import ascii_words, collect_sorted, allocate_capped_budget
from wedgework.llm import queries
from wedgework.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="module")
def tables() -> str:
    return data_dir("sf0.01")


def collect_query_rows(tables_dir: str, table_name: str) -> list[dict]:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_contamination_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{tables}/{name}.parquet"))
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, tables).toArrow(), expected)


def test_hard_negatives_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet")
        )
        expected = connection.sql(queries.HARD_NEGATIVES_SQL).to_arrow_table()
    assert len(expected) > 100
    assert_same_rows(
        queries.hard_negatives(spark, data_dir("sf0.1")).toArrow(), expected
    )


def test_curriculum_mix_meets_source_targets_within_tolerance(spark, tables):
    docs = collect_query_rows(tables, "documents")
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(ascii_words(doc["text"]))
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted(source_sizes))
    }
    targets = allocate_capped_budget(
        1.5 * source_sizes.total(),
        weights,
        {name: 2 * n for name, n in source_sizes.items()},
    )
    for row, doc in zip(
        collect_sorted(queries.curriculum_mix(spark, tables)), docs, strict=True
    ):
        size, source = len(ascii_words(doc["text"])), doc["source"]
        assert (row["size"], row["source_size"]) == (size, source_sizes[source])
        assert row["target"] == pytest.approx(targets[source], rel=1e-12)
        assert row["taken"] in (0, size, 2 * size)
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_token_digests_match_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    start = 0
    shard_rows = collect_sorted(queries.token_shard_contents(spark, tables))
    round_trips = collect_sorted(queries.bpe_round_trip(spark, tables))
    for doc, shard_row, round_trip in zip(
        collect_query_rows(tables, "documents"), shard_rows, round_trips, strict=True
    ):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        checksum = zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
        assert list(shard_row.values()) == [
            doc["doc_id"],
            start,
            len(ids) + 1,
            checksum,
        ]
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert list(round_trip.values()) == [
            doc["doc_id"],
            len(ids),
            *map(sha256, texts),
        ]
        start += len(ids) + 1


def test_archive_round_trip_preserves_all_pages(spark, tables):
    records = collect_sorted(queries.archive_round_trip(spark, tables), "page_id")
    for record, page in zip(records, collect_query_rows(tables, "pages"), strict=True):
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(payload),
            digest,
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicate_classes,
        queries.perplexity_verdicts,
    ],
)
def test_query_without_text_output_avoids_text_shuffle_with_auto_broadcast_disabled(
    spark, query
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    shuffle_bytes = collect_plan_metrics(
        query(session, data_dir("sf0.001")), "shuffleBytesWritten"
    )
    text_bytes = sum(
        len(doc["text"]) for doc in collect_query_rows(data_dir("sf0.001"), "documents")
    )
    assert 0 < sum(shuffle_bytes) < text_bytes / 10


def test_unmatched_urls_include_allow_and_block_verdicts(spark, tables):
    verdicts = queries.url_verdicts(spark, tables).collect()
    assert len(verdicts) == len(collect_query_rows(tables, "pages"))
    assert {row.verdict for row in verdicts if row.rule is None} == {"allow", "block"}


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.perplexity_verdicts]
)
def test_filters_keep_good_documents_and_drop_most_bad_ones(spark, tables, query):
    verdicts = {row["doc_id"]: row for row in collect_sorted(query(spark, tables))}
    kept_by_quality = defaultdict(list)
    for label in collect_query_rows(tables, "labels"):
        if not verdicts[label["doc_id"]].get("base_failed"):
            kept_by_quality[label["quality"]].append(verdicts[label["doc_id"]]["kept"])
    assert np.mean(kept_by_quality[1]) >= 0.97 and np.mean(kept_by_quality[0]) <= 0.5


@pytest.mark.parametrize(
    ("query", "is_gone"),
    [
        (queries.near_duplicate_classes, lambda row: not row["kept"]),
        (queries.repeated_lines, lambda row: not row["clean_text"].strip()),
        (queries.repeated_passages, lambda row: not row["clean_text"].strip()),
    ],
)
def test_dedup_removes_later_duplicates_and_keeps_most_documents(
    spark, tables, query, is_gone
):
    rows = collect_sorted(query(spark, tables))
    seen = set()
    for row, doc in zip(rows, collect_query_rows(tables, "documents"), strict=True):
        assert is_gone(row) or doc["text"] not in seen or len(doc["text"].split()) < 50
        seen.add(doc["text"])
    assert 0 < sum(map(is_gone, rows)) < len(rows) / 5
