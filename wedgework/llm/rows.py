"""Helpers for preserving input rows through an operator and joining its results back to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.operators.skew import JoinSide, balanced_join
from wedgework.sources.scratch import MaterializedTable

KEY = ["id", "variant"]
KEY_SCHEMA = "id long, variant long"

_NULL_ID = (1 << 63) - 1
_JSON_OPTIONS = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyyMMddHHmmss.SSSSSS"
)


def pack_row(frame: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name clashes with working columns."""
    return frame.select(F.struct("*").alias("row"), *named(working_columns))


def unpack_row(frame: DataFrame, **results: Column) -> DataFrame:
    """Unpack ``row`` and append the result columns, replacing input columns of the same name."""
    names = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # Use two selects, or a lambda in the results could resolve a working name to an input column.
    computed = frame.select("row", *named(results))
    return computed.select(
        *(F.col("row")[name].alias(name) for name in names), *results
    )


def named(columns: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def encode_id(raw_id: Column) -> Column:
    """Encode an id as a non-null key component, with null ids sorting last."""
    return F.coalesce(raw_id.cast("long"), F.lit(_NULL_ID))


def decode_id(key: Column) -> Column:
    """Decode a key component back to its nullable id."""
    return F.nullif(key, F.lit(_NULL_ID))


@dataclass(frozen=True)
class Corpus:
    """Packed rows with a unique, non-null ``(id, variant)`` key that sorts by id.

    Null ids sort last. Rows with the same id but different text are separate documents,
    distinguished by ``variant``. Rows with the same id and text are deduplicated. If their other
    columns differ, the row whose JSON encoding sorts first is kept, regardless of input order.
    """

    rows: DataFrame
    text: Column

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        **extra: Column,
    ) -> Corpus:
        """Build a corpus, with ``extra`` working columns computed from the input columns."""
        rows = pack_row(
            frame,
            id=encode_id(F.col(id_column)),
            variant=F.lit(0).cast("long"),
            **extra,
        )
        text = F.coalesce(F.col("row")[text_column], F.lit(""))
        if not rows.groupBy("id").count().filter("count > 1").isEmpty():
            # Compare rows as JSON because some column types, such as maps, are not orderable.
            row_json = F.to_json(
                F.col("row").withField(text_column, F.lit("")), _JSON_OPTIONS
            )
            sort_key = F.struct(row_json, F.col("row")[text_column].isNull())
            rows = (
                rows.withColumn("variant", F.xxhash64(text))
                .groupBy(*KEY)
                .agg(F.min_by(F.struct("row", *extra), sort_key).alias("first"))
                .select("first.*", *KEY)
            )
        return cls(rows, text)

    @property
    def texts(self) -> DataFrame:
        """Return ``(id, variant, text)``, with null text replaced by an empty string."""
        return self.rows.select(*KEY, self.text.alias("text"))

    def join(self, results: MaterializedTable, how: str = "left") -> DataFrame:
        """Join at most one result row to each document. Small results avoid shuffling the text."""
        return balanced_join(JoinSide(self.rows), JoinSide.of(results), KEY, how)
