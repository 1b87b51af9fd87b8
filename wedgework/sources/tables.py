"""Schemas and a reader for the Parquet input tables of the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "follow_arcs": "src long, dst long, followed_at timestamp",
    "edge_lines": "line_id long, file_name string, line_text string",
    "degree_lines": "line_id long, file_name string, line_text string",
    "upload_lines": "line_id long, upload_id long, line_text string",
    "edge_events": (
        "event_id long, src long, dst long, op string, event_time timestamp, arrived_at timestamp"
    ),
    "mentions": "mention_id long, src_handle string, dst_handle string, sent_at timestamp",
    "accounts": "account_id long, handle string, lang string",
    "spam_labels": "account_id long, is_spam boolean",
    "pair_labels": "pair_id long, src long, dst long, accepted boolean",
    "lineitem": "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber long",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, without inferring its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
