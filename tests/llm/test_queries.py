"""Tests for the full-table queries against sample tables and empty tables."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from rostermend.llm import bpe, queries, sql
from rostermend.storage.scratch import scratch_scope
from tests.llm.corpus import split_words
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_nearest_neighbours import compute_expected_neighbours
from tests.llm.test_quality import compute_expected_counts
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.support import to_multiset, read_rows

QUERIES = (
    queries.deduplicated_lines,
    queries.source_mix,
    queries.license_findings,
    queries.quality_verdicts,
    queries.deduplicated_spans,
    queries.near_duplicate_classes,
    queries.document_shards,
    queries.url_verdicts,
    queries.nearest_vectors,
    queries.token_round_trip,
)


def run_all_queries(spark, data_dir):
    """Run all queries concurrently, each in its own Spark session."""

    def run_query(query):
        with scratch_scope(spark):
            return query(spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(QUERIES, pool.map(run_query, QUERIES)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, sample_tables):
    return run_all_queries(spark, sample_tables)


@pytest.fixture(scope="module")
def texts(sample_tables):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_tables, "documents")}


@pytest.fixture(scope="module")
def per_document(results, texts):
    def get_rows_with_text(query):
        rows = results[query].to_pylist()
        assert sorted(row["doc_id"] for row in rows) == sorted(texts)
        return [(row, texts[row["doc_id"]]) for row in rows]

    return get_rows_with_text


def test_empty_tables_return_empty_results_with_same_schema(
    spark, sample_tables, folder, results
):
    for name in ("documents", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), f"{folder}/{name}.parquet")
    for query, result in run_all_queries(spark, folder).items():
        assert (len(result), result.schema) == (0, results[query].schema)


def test_removes_duplicate_lines(per_document):
    rows = per_document(queries.deduplicated_lines)
    line_counts = Counter(
        line for row, _ in rows for line in row["text"].split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1}
    assert all(row["text"] == text for row, text in rows if not row["n_removed"])


def test_source_mix_matches_corpus_size(per_document):
    rows = per_document(queries.source_mix)
    assert all(
        row["size"] == len(split_words(text)) >= row["taken"] / 3 for row, text in rows
    )
    total = sum(row["size"] for row, _ in rows)
    assert sum(
        {row["source"]: row["target"] for row, _ in rows}.values()
    ) == pytest.approx(total)
    assert sum(row["taken"] for row, _ in rows) == pytest.approx(total, rel=0.03)


def test_detects_license_phrases_at_any_position(per_document):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = per_document(queries.license_findings)
    for row, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            i: label
            for i, word in enumerate(words)
            for phrase, label in phrases.items()
            if phrase.startswith(word)
            and " ".join(words[i : i + len(phrase.split())]) == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(matches, default=None)
        assert row["last_word"] == max(matches, default=None)
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
    assert {"mit", "apache-2.0", "gpl,gpl-3.0"} <= {row["labels"] for row, _ in rows}


def test_quality_verdicts_match_labels(per_document, sample_tables):
    rows = per_document(queries.quality_verdicts)
    assert all(
        compute_expected_counts(text).items() <= row.items() for row, text in rows
    )
    kept_by_id = {row["doc_id"]: row["kept"] for row, _ in rows}
    labels = read_rows(sample_tables, "labels")
    good_kept, poor_kept = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == n]
        for n in (1, 0)
    )
    assert np.mean(good_kept) > 0.97
    assert np.mean(poor_kept) < 0.1


def test_deduplicated_spans_match_reference_sql(results, sample_tables):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'")
        expected = conn.sql(sql.DEDUPLICATED_SPANS).to_arrow_table()
    assert results[queries.deduplicated_spans].column_names == expected.column_names
    assert to_multiset(results[queries.deduplicated_spans]) == to_multiset(expected)


def test_duplicate_classes_group_exact_and_near_duplicates(per_document):
    classes = {
        (text, row["class_id"])
        for row, text in per_document(queries.near_duplicate_classes)
    }
    assert len(classes) == len(dict(classes)) > len(set(dict(classes).values()))


def test_shards_are_balanced(per_document):
    rows = per_document(queries.document_shards)
    assert_shards_balanced_and_contiguous([row for row, _ in rows], queries.N_SHARDS)
    for row, text in rows:
        assert (row["size"], row["text_crc32"]) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )


def test_every_page_gets_a_verdict(results, sample_tables):
    rows = results[queries.url_verdicts].to_pylist()
    assert len(rows) == len(read_rows(sample_tables, "pages"))
    listed = {(rule.host + rule.path, rule.verdict) for rule in queries.URL_LIST}
    unlisted = {(None, "allow"), (None, "block")}
    assert (
        listed <= {(row["rule"], row["verdict"]) for row in rows} <= listed | unlisted
    )
    assert any(row["mined_rule"] for row in rows if row["rule"] is None)


def test_nearest_neighbour_search_meets_recall_target(results, sample_tables):
    rows = sorted(read_rows(sample_tables, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = compute_expected_neighbours(
        vectors, range(0, len(rows), queries.QUERY_STRIDE), 5
    )
    expected = to_multiset(
        (query_id, vec_id, score) for query_id, _, vec_id, score in neighbours
    )
    actual = to_multiset(results[queries.nearest_vectors].drop_columns("rank"))
    assert actual.total() == expected.total()
    assert (actual & expected).total() >= 0.9 * expected.total()


def test_tokens_match_tiktoken_and_round_trip(per_document):
    encoding = build_tiktoken_encoding(bpe.read_ranks())
    for row, text in per_document(queries.token_round_trip):
        ids = encoding.encode_ordinary(text)
        digests = sha256(",".join(map(str, ids))), sha256(text)
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids),
            *digests,
        )
