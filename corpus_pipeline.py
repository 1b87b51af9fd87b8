"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages but the last preserve the columns of ``docs``, regardless of their
names. Every stage processes texts without truncation, returns an empty result for empty input, and
leaves behind at most one small scratch table, which the returned DataFrame depends on.

From the command line, ``python corpus_pipeline.py TABLES OUTPUT`` calls :func:`run_resumably`.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import bpe
from wedgework.llm.decontamination import find_contamination
from wedgework.llm.line_dedup import dedup_lines
from wedgework.llm.near_dedup import near_duplicates
from wedgework.llm.quality_rules import apply_rules, calibrate, fails_base_rules
from wedgework.llm.queries import TOKENIZER, read_table
from wedgework.llm.text import with_columns_once
from wedgework.llm.tokenizing import tokenizer_file
from wedgework.session import session_builder
from wedgework.sources import text_folders
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import new_scratch_path, scratch_scope

TABLES = ("documents", "labels", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language rules calibrated on ``labels``.

    Null and empty texts are dropped, and long texts are not truncated. A null ``lang`` is treated
    as its own language, and a ratio equal to its threshold passes. Rows are evaluated
    independently, so null ids and duplicate rows are preserved. Empty input gives an empty result,
    and input column names cannot collide with internal ones.
    """
    thresholds = calibrate(docs, read_table(spark, sf_dir, "labels"), "lang")
    flagged = apply_rules(_pack_input_columns(docs), thresholds, "given.lang")
    return _unpack_input_columns(flagged.filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, then drop shortened documents that fail the base quality rules.

    ``n_chars`` is recomputed if present. Documents with no removed lines are kept, even if null or
    empty, and long texts are not truncated. Each duplicate line is kept in the document with the
    smallest id (nulls last). Rows are deduplicated on id and text. Empty input gives an empty
    result, and input column names cannot collide with internal ones.
    """
    fails_recheck = F.when(
        F.array_size("removed_lines") > 0, fails_base_rules(F.col("shortened"))
    )
    deduplicated = with_columns_once(
        dedup_lines(_pack_input_columns(docs)), shortened=F.col("clean_text")
    )
    cleaned = _unpack_input_columns(
        deduplicated.filter(~fails_recheck.otherwise(False)), text="shortened"
    )
    return cleaned.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster, and long texts are not truncated. Null ids sort
    last, and rows are deduplicated on id and text. Empty input gives an empty result, and input
    column names cannot collide with internal ones.
    """
    return _unpack_input_columns(
        near_duplicates(_pack_input_columns(docs)).filter("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept, and long texts are not truncated. Ids may be null, and rows are
    deduplicated on id and text. Empty input gives an empty result, and input column names cannot
    collide with internal ones.
    """
    flagged = find_contamination(
        _pack_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_input_columns(flagged.filter("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, ``decoded_text`` and ``n_tokens``.

    Null and empty texts produce no tokens, and long texts are not truncated. Rows are encoded
    independently, so null ids and duplicate rows are preserved. Empty input gives an empty result.
    The three output columns overwrite input columns of the same name; all others pass through.
    """
    encoded = bpe.round_trip(docs, tokenizer_file(TOKENIZER)).drop("text")
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output to ``output_dir/<stage name>``.

    An interrupted run resumes after its last completed stage. If any input file has changed in the
    meantime, ``FileExistsError`` is raised and the existing output is left untouched.
    """
    table_paths = (f"{sf_dir}/{table}.parquet" for table in TABLES)
    lineage = ", ".join(
        text_folders.fingerprint_input(spark, path) for path in table_paths
    )

    def write_stage(stage: Callable, docs: DataFrame, staging_dir: HadoopPath) -> None:
        with scratch_scope(spark):
            text_folders.write_parquet(stage(spark, docs, sf_dir), staging_dir)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = HadoopPath(spark, output_dir) / name
        lineage = f"{lineage} > {name}"
        if text_folders.is_path_available(stage_dir):
            text_folders.publish(stage_dir, partial(write_stage, stage, docs), lineage)
        else:
            text_folders.require_complete(stage_dir, lineage)
        docs = spark.read.parquet(str(stage_dir))
    return docs


def main() -> None:
    """Prepare a corpus for training, and print how many documents each stage has left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help=f"the folder that holds {', '.join(TABLES)} as Parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    spark = session_builder().getOrCreate()
    run_resumably(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count(), sep="\t")


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into the ``given`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _unpack_input_columns(rows: DataFrame, text: str = "text") -> DataFrame:
    return rows.select(
        F.col("given").withField("text", F.col(text)).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    main()
