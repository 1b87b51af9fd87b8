"""Report queries that take ``(spark, data_dir)`` and apply an operator to a full Parquet table.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding,
label)``. Long outputs are reported as digests.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import bpe, quality_rules, warc
from wedgework.llm.curriculum import Curriculum
from wedgework.llm.decontamination import find_contamination
from wedgework.llm.hard_negatives import mine_hard_negatives
from wedgework.llm.line_dedup import dedup_lines
from wedgework.llm.near_dedup import near_duplicates
from wedgework.llm.perplexity import filter_by_perplexity
from wedgework.llm.suffix_dedup import dedup_passages
from wedgework.llm.token_alignment import align_tokens, score_links
from wedgework.llm.token_shards import write_token_shards
from wedgework.llm.tokenizing import tokenizer_file
from wedgework.llm.url_filter import Rule, filter_urls
from wedgework.operators.ranking import with_sliced_position
from wedgework.sources.scratch import save, new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Sampling interval for anchors in hard negative mining.
ANCHOR_STEP = 100

# Weights at the start and end of training, assigned to sources round-robin. Their means are 3, 1
# and 2, and weight shifts from the highest-weighted source to the other two as training progresses.
WEIGHT_SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of ``<data_dir>/<name>.parquet``, or all columns by default."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result, using rules calibrated per language."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    cutoffs = quality_rules.calibrate(docs, read_table(spark, data_dir, "labels"))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = quality_rules.apply_rules(docs, cutoffs)
    return results.select("doc_id", *stat_cols, "base_failed", "kept", "failed_rules")


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read them back to report each document's location and checksum."""

    def compute_checksums(token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.values.to_numpy()
        bounds = pairwise(token_ids.offsets.to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in bounds], pa.int64()
        )

    shards = write_token_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "token-shards"),
        tokenizer_file(TOKENIZER),
        end_id=END_OF_DOCUMENT,
    )
    return shards.map_documents("ids_crc32 long", compute_checksums)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS words
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id,
        unnest(range(found.start, found.start + found.size)) AS position
    FROM windows found JOIN windows item USING (words)
    WHERE item.is_item AND NOT found.is_item
), totals AS (
    SELECT id, any_value(n_words) AS n_words, count(DISTINCT position) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '') AS items
    FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
    GROUP BY id
)
SELECT id AS doc_id, n_words, n_hit, n_items, sha256(items) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM totals
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    ids_string = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.round_trip(docs, tokenizer_file(TOKENIZER)).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to the character models."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, training on good, non-toxic documents."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")
    return filter_by_perplexity(docs, trusted).drop("text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    n_removed = _size("removed_lines").alias("n_removed_lines")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", n_removed, "removed_lines", "clean_text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages (50+ words) and its text without later copies."""
    return dedup_passages(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    ).drop("text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, then read back and report each page's record."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_path)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_path).drop("payload")
    )
    payload_cols = "payload_bytes", "payload_digest"
    return records.select(
        "page_id", *payload_cols, "record_type", "refers_to", "segments", "problem"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return near_duplicates(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    ).drop("text")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every 100th embedding."""
    return training_triples(read_table(spark, data_dir, "embeddings"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Build the :func:`hard_negatives` report from any DataFrame of embeddings."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ANCHOR_STEP == 0)


HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS is_alike,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positives.id AS positive_id,
    row_number() OVER (
        PARTITION BY anchor_id, positives.id ORDER BY scored.score DESC, scored.id
    )::INTEGER AS rank,
    scored.id AS negative_id, positives.score AS positive_score, scored.score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT scored.is_alike
    AND 100 * scored.score BETWEEN 80 * positives.score AND 100 * positives.score
QUALIFY rank <= 5
"""


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's allocation and training positions for a budget of 150% of all words."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    sources = save(docs.select("source").distinct())
    ranked_sources = with_sliced_position(
        sources.frame, sources.rows, [F.asc_nulls_last("source")]
    )
    weight_pairs = F.array(*(F.lit(list(weights)) for weights in WEIGHT_SCHEDULES))
    schedules = ranked_sources.withColumn(
        "weights", weight_pairs[F.col("position") % len(WEIGHT_SCHEDULES)]
    )
    mixture = Curriculum.plan(docs, schedules, budget=1.5, max_epochs=2).documents()
    return mixture.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "starts"
    )


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's alignment between two tokenizers and the frequency of its links."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    size_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_group_sizes",
        "n_links": "links",
    }
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    alignments = align_tokens(docs, *map(tokenizer_file, ALIGNED_TOKENIZERS)).select(
        "doc_id",
        *(_size(array_col).alias(name) for name, array_col in size_cols.items()),
        digest.alias("groups_sha256"),
        "links",
    )
    return score_links(alignments).select(
        "doc_id", *size_cols, "n_best", "count_sum", "groups_sha256"
    )


def _size(array_col: str) -> Column:
    return F.array_size(array_col).cast("long")
