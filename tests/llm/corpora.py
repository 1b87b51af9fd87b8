"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wedgework.llm import linking

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"row id variant words count key stratum removed both node check".split(),
    "a.b `c`",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  leading and\ttrailing\r\n",
    "İstanbul ΟΔΟΣ Straße ǅ e\u0301 \u0301alone",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
    "漢字かな 😀👩‍👩‍👧 \U0010ffff nul\x00byte",
    "it's DON'T we'll 'RE 3.14 x²  <|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
    "#*$%&|<> !!! ... word.,; Word?!",
]


class TextGenerator:
    """Generate synthetic text with a Zipf-like word frequency distribution."""

    def __init__(self, seed: int = 0, vocabulary: int = 3000):
        self.random = random.Random(seed)
        lengths = (self.random.randint(2, 9) for _ in range(vocabulary))
        self.vocabulary = [
            "".join(self.random.choices("aeioubdklmnrsté", k=n)) for n in lengths
        ]
        self._weights = [1 / (rank + 5) for rank in range(vocabulary)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Apply ``n_edits`` random word substitutions, deletions or insertions to ``text``."""
        words = text.split(" ")
        for _ in range(n_edits):
            index, (n_removed, n_added) = self.random.randrange(
                len(words)
            ), self.random.choice(_EDITS)
            words[index : index + n_removed] = self.words(n_added)
        return " ".join(words)


_EDITS = [(1, 1), (1, 0), (0, 1)]


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])


def collect_sorted(result: DataFrame, column: str = "doc_id") -> list[dict]:
    return result.toArrow().sort_by(column).to_pylist()


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def min_id_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def record_pair_row_counts(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Patch ``linking.save`` to append each saved pair table's row count to the returned list."""
    counts, original_save = [], linking.save

    def save_and_record(df: DataFrame, **metrics):
        saved = original_save(df, **metrics)
        if "src" in df.columns:
            counts.append(saved.rows)
        return saved

    monkeypatch.setattr(linking, "save", save_and_record)
    return counts


def record_python_plan_nodes(monkeypatch: pytest.MonkeyPatch) -> list[list[str]]:
    """Patch Parquet writes to append each plan's Python execution nodes to the returned list."""
    python_nodes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        python_nodes.append(re.findall(r"\w*(?:Python|InArrow|InPandas)\w*", plan))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return python_nodes


def allocate_capped_budget(budget: float, weights: dict, caps: dict) -> dict:
    """Allocate a budget by weight, repeatedly redistributing any excess over the caps."""
    targets = dict.fromkeys(weights, 0.0)
    while budget > 0 and (
        below_cap := [name for name in weights if targets[name] < caps[name]]
    ):
        budget_per_weight = budget / sum(weights[name] for name in below_cap)
        budget = 0
        for name in below_cap:
            uncapped_target = targets[name] + budget_per_weight * weights[name]
            targets[name] = min(uncapped_target, caps[name])
            budget += uncapped_target - targets[name]
    return targets
