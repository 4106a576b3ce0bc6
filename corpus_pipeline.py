"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the document ``COLUMNS``. Empty input produces empty output at every
stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from rostermend.llm import bpe
from rostermend.llm.corpus import WORD_PATTERN, to_utf8_bytes
from rostermend.llm.jaccard_join import JaccardJoin
from rostermend.llm.line_dedup import dedup_lines
from rostermend.llm.mixing import cyclic_weights, mix_documents
from rostermend.llm.quality import filter_by_quality
from rostermend.storage.scratch import materialize_steps

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, and outliers per language and source."""
    return filter_by_quality(docs.select(*COLUMNS))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those with no words or null text on input
    are kept.
    """
    deduped = dedup_lines(docs.select(*COLUMNS))
    filtered = deduped.filter(
        (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return filtered.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the earliest document in each near-duplicate cluster.

    Documents without words are always kept.
    """
    return JaccardJoin().keep_first(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so word counts per source (null last) follow cyclic weights 1, 2, 3."""
    docs = docs.select(*COLUMNS)
    return mix_documents(docs, cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as BPE ``token_ids``. Null text produces no tokens.

    ``round_trips`` is true if the tokens decode to the original text, which holds for valid UTF-8.
    """
    return bpe.round_trip(docs.select(*COLUMNS), bpe.read_ranks()).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (to_utf8_bytes("decoded") == to_utf8_bytes("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch space."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_steps(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
