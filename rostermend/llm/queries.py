"""Queries that run each corpus operator on a full table: ``(spark, data_dir) -> DataFrame``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from rostermend.llm import bpe, quality
from rostermend.llm.corpus import to_utf8_bytes, word_count
from rostermend.llm.jaccard_join import JaccardJoin
from rostermend.llm.license_templates import PHRASES
from rostermend.llm.licenses import distinct_labels, scan_licenses
from rostermend.llm.line_dedup import dedup_lines
from rostermend.llm.mixing import cyclic_weights, plan_mix
from rostermend.llm.nearest_neighbours import VectorIndex
from rostermend.llm.sharding import assign_shards
from rostermend.llm.substring_dedup import remove_repeated_spans
from rostermend.llm.text_counts import add_text_counts
from rostermend.llm.url_filters import (
    ALLOW,
    BLOCK,
    ListRule,
    apply_list_rules,
    classify_urls,
    mine_rules,
)
from rostermend.operators.rows import ensure_parallelism
from rostermend.storage.scratch import materialize

N_SHARDS = 16
N_NEIGHBOURS = 5
QUERY_STRIDE = 50

URL_LIST = (
    ListRule(BLOCK, "net", "/"),
    ListRule(ALLOW, "example.net", "/en/"),
    ListRule(BLOCK, "example.com", "/de/"),
    ListRule(ALLOW, "org", "/fr/"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from every document."""
    docs = dedup_lines(_read_documents(spark, data_dir))
    n_removed = size("removed_lines").alias("n_removed")
    return docs.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    docs = _table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = plan_mix(sizes, cyclic_weights(sizes), size=col("size"))
    sampled_size = (col("size") * col("n_copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "n_copies"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license phrases and full license notices in every document."""
    docs = scan_licenses(ensure_parallelism(_read_documents(spark, data_dir)))
    phrase_labels = [phrase.label for phrase in PHRASES]
    phrases = F.filter("matches", lambda match: match["label"].isin(phrase_labels))
    return docs.select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        array_join(distinct_labels(phrases), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality for its language and source, with any failure reasons."""
    docs = ensure_parallelism(_read_documents(spark, data_dir, *quality.GROUP))
    counts = materialize(add_text_counts(docs).drop("text"), "counts")
    evaluated = quality.evaluate_quality(
        counts, quality.fit_thresholds(quality.sketch_signals(counts))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus and hash each document's remaining text."""
    docs = remove_repeated_spans(_read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    kept_sha256 = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_words", "n_removed", kept_sha256)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    docs = _read_documents(spark, data_dir)
    return JaccardJoin().classes(docs).select("doc_id", "class_id", "n_links")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8_bytes()).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assigned = assign_shards(materialize(docs, "sizes"), N_SHARDS)
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from its labels."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_LIST, mine_rules(apply_list_rules(pages, URL_LIST))
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "mined_rule",
        "mined_verdict",
        "confidence",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for every vector whose id is divisible by 50."""
    vectors = _table(spark, data_dir, "embeddings")
    index = VectorIndex(vectors)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return index.search(queries, N_NEIGHBOURS, index.calibrate(queries, N_NEIGHBOURS))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = ensure_parallelism(_read_documents(spark, data_dir))
    ranks = bpe.read_ranks()
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
