"""Shared conventions and helpers for operators on document tables.

A document has an integer ``doc_id`` and a ``text``; either may be null or duplicated. Documents are
ordered by id, nulls last, and then by a hash of the text. Rows that match on both are duplicates of
the same document: they tie in the ordering and all get the same result.

Other columns pass through. An operator's output column replaces any input column of the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rostermend.session import configured
from rostermend.storage.scratch import materialize_steps

KEY = ("doc", "tie")
_NULL_ID = 2**63 - 1

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CORPUS_SPARK_CONF = {
    # Cap the batch size: a Python worker retains the memory allocated for its largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Disable auto broadcast: both join sides grow with the corpus and far exceed their file sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def key_columns(*extra_cols: str) -> list[Column]:
    """Return the two non-null numeric ``KEY`` columns that identify and order documents.

    ``extra_cols`` names additional columns that must match for rows to be the same document.
    """
    doc = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    return [doc.alias("doc"), xxhash64("text", *extra_cols).alias("tie")]


def as_doc_id(doc: Column) -> Column:
    """Convert a ``doc`` key back to its nullable document id.

    Avoids ``nullif``, which would make Spark carry unused texts through the join.
    """
    return when(doc != _NULL_ID, doc)


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def digest(text_col: str) -> Column:
    """Return a 16-byte hash of a text column for equality comparisons."""
    return unhex(substring(sha2(text_col, 256), 1, 32))


def pack(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with working columns."""
    return rows.select(struct("*").alias("row"), *working_cols)


def unpack(rows: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Reverse ``pack``, adding the ``kept`` working columns and the ``computed`` columns."""
    outputs = {name: col(name) for name in kept} | computed
    columns = [
        (
            outputs.pop(name.lower()).alias(name.lower())
            if name.lower() in outputs
            else col("row")[name].alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(value.alias(name) for name, value in outputs.items())
    )


def pack_distinct_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one packed row per document with its ``KEY``, deduplicating before the shuffle."""
    row_hash = xxhash64(col("row").cast("string"))
    return (
        pack(docs, *key_columns(*extra_cols))
        .groupBy(*KEY)
        .agg(min_by("row", row_hash).alias("row"))
    )


def materialize_corpus_steps(
    spark: SparkSession, label: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``materialize_steps`` for a corpus self-join, using the same plan at any corpus size."""
    with configured(spark, _CORPUS_SPARK_CONF):
        return materialize_steps(spark, label, steps)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack the documents and left join them to ``findings`` on ``KEY``.

    ``findings`` must be materialized and have at most one row per ``KEY``. Both sides then come
    directly from a shuffle, so Spark can split the skewed partition of a heavily duplicated document.
    """
    return pack(docs, *key_columns()).join(findings, list(KEY), "left")
