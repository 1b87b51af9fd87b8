from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    collect_sorted,
    frame,
    record_python_plan_nodes,
)
from wedgework.llm.queries import TOKENIZER
from wedgework.llm.tokenizing import tokenizer_file
from wedgework.sources import scratch


def write_tables(spark, data_dir, rows: list[tuple], benchmark_text: str) -> str:
    extra_columns = {"n_chars": F.length("text").cast("long"), "kept": F.lit("mine")}
    tables = {
        "documents": frame(spark, rows).withColumns(extra_columns),
        "labels": spark.createDataFrame(
            [(0, 1, 0)], "doc_id long, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    generator = TextGenerator()
    first, second, footer, benchmark_text = (
        generator.text(count) for count in (200, 100, 8, 30)
    )
    rows = [
        (0, f"{first}\n{footer}", "en"),
        (1, f"{second}\n{footer.upper()}", None),
        (1, f"{second}\n{footer.upper()}", None),
        (2, "too short", "en"),
        (3, None, "en"),
        (4, f"{first}\n{footer}", "en"),
        (
            5,
            "\n".join(" ".join(first.split()[i : i + 50]) for i in range(0, 200, 50)),
            "en",
        ),
        (6, f"{generator.text(100)} {benchmark_text}", "en"),
        (7, f"{generator.edited(second, 2)}\nonly this stub is left", "en"),
    ]
    data_dir = write_tables(spark, tmp_path, rows, benchmark_text)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, retained_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_dtypes
        retained_ids.append([row["doc_id"] for row in collect_sorted(docs)])
    assert retained_ids == [[0, 1, 1, 4, 5, 6, 7], [0, 1, 5, 6], [0, 1, 6], [0, 1]]

    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    encoded = collect_sorted(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    for row, text in zip(encoded, [rows[0][1], second], strict=True):
        assert row["token_ids"] == tokenizer.encode(text, add_special_tokens=False).ids
        assert (row["n_chars"], row["kept"]) == (len(text), "mine")


TEXT = TextGenerator(1).text(60)
OTHER = TextGenerator(2).text(60)
LONG_TEXT = "\n".join(TextGenerator(seed).text(30_000) for seed in (3, 4))

# A regular row, the same ID with different text, null, empty and very long texts, and a null-ID duplicate.
EDGE_CASE_ROWS = [
    (1, TEXT, "en"),
    (1, OTHER, None),
    (2, None),
    (3, ""),
    (4, LONG_TEXT),
    (None, TEXT, "en"),
]

# Indices of the EDGE_CASE_ROWS that each stage retains when the first row is duplicated in the input.
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [0, 0, 1, 4, 5],
    "line_dedup": [0, 1, 2, 3, 4],
    "near_dedup": [0, 1, 2, 4],
    "decontamination": [0, 2, 3, 4, 5],
    "bpe_encoding": [0, 0, 1, 2, 3, 4, 5],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_handles_edge_cases_and_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "scratch"))
    data_dir = write_tables(
        spark, tmp_path, [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS], OTHER
    )
    conflicting = [
        *CONFLICTING_COLUMNS,
        "given",
        "shortened",
        "clean_text",
        "contaminated",
        "token_ids",
        "n_tokens",
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select(
        "*", F.col("text").alias("was"), *(F.lit("mine").alias(n) for n in conflicting)
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = stage(spark, docs, data_dir).toArrow().to_pylist()
    assert len({file.parent for file in (tmp_path / "scratch").rglob("*.parquet")}) <= 1

    expected = Counter(EDGE_CASE_ROWS[i][:2] for i in EXPECTED_ROWS_BY_STAGE[name])
    assert Counter((row["doc_id"], row["was"]) for row in rows) == expected
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    for row in rows:
        if name == "bpe_encoding":
            ids = tokenizer.encode(row["was"] or "", add_special_tokens=False).ids
            assert (row.pop("token_ids"), row.pop("n_tokens")) == (ids, len(ids))
        else:
            assert list(row) == docs.columns and row["text"] == row["was"]
        assert {row[column] for column in conflicting if column in row} == {"mine"}
    assert stage(spark, docs.limit(0), data_dir).collect() == []


@pytest.mark.parametrize("rows", [[], [(None, TextGenerator().text(20), None)]])
def test_run_handles_empty_and_single_row_input(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, "unused"))
    assert [row.doc_id for row in result.collect()] == [row[0] for row in rows]


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    input_counts = []

    def drop_first(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.filter(F.col("doc_id") > docs.agg(F.min("doc_id")).first()[0])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first), ("two", drop_first)]
    )
    data_dir = write_tables(
        spark, tmp_path, [(n, "text", "en") for n in range(3)], "unused"
    )
    output_dir = tmp_path / "out"
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumably(spark, data_dir, str(output_dir))
    for _ in range(2):
        result = corpus_pipeline.run_resumably(spark, data_dir, str(output_dir))
        assert [row.doc_id for row in result.collect()] == [2]
    assert input_counts == [3, 2, 2]

    paths_before = sorted(output_dir.rglob("*"))
    labels_path = f"{data_dir}/labels.parquet"
    spark.read.parquet(labels_path).write.mode("append").parquet(labels_path)
    with pytest.raises(FileExistsError, match="was made from"):
        corpus_pipeline.run_resumably(spark, data_dir, str(output_dir))
    assert sorted(output_dir.rglob("*")) == paths_before


def test_line_dedup_stage_runs_without_python_workers(spark, tmp_path, monkeypatch):
    generator = TextGenerator()
    python_nodes = record_python_plan_nodes(monkeypatch)
    first = generator.text(60)
    second = generator.text(60)
    output_dir = str(tmp_path / "result")
    docs = frame(spark, [(0, first), (1, f"{second}\n{generator.edited(first, 1)}")])
    dict(corpus_pipeline.STAGES)["line_dedup"](
        spark, docs, str(tmp_path)
    ).write.parquet(output_dir)
    assert len(python_nodes) > 1 and not any(python_nodes)
    assert [row["text"] for row in collect_sorted(spark.read.parquet(output_dir))] == [
        first,
        second,
    ]
