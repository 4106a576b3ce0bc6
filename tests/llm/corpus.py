"""Helpers for building small test corpora from randomly generated words."""

import random

from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Temporary column names used by the operators. Input columns with these names must be preserved.
INTERNAL_COLUMN_NAMES = (
    "row",
    "doc",
    "tie",
    "place",
    "digest",
    "count",
    "before",
    "_range",
    "a.b",
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)


def make_edge_case_rows(first_id):
    """Return rows with null, empty, blank and long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_text = generate_text("twice", 40)
    texts = [
        None,
        "",
        " \n\t\n",
        "x" * 200_000,
        generate_text("long", 30_000),
        "Ünï 字 😀\0 \x1c\xa0end",
    ]
    return [
        *enumerate(texts, first_id),
        (None, generate_text("no id", 40)),
        (None, None),
        (first_id + 10, duplicate_text),
        (first_id + 10, duplicate_text),
        (first_id + 10, generate_text("same id", 40)),
    ]


def with_conflicting_columns(df, *output_columns):
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def assert_columns_preserved(records):
    assert {record[name] for record in records for name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }


def collect_records(df):
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    return df.toArrow().to_pylist()


def get_sorted_distinct_docs(docs):
    """Return distinct ``(doc_id, text)`` pairs sorted by ID (nulls last), then by text hash."""
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    return [
        tuple(row)
        for row in docs.select("doc_id", "text").distinct().sort(*sort_keys).collect()
    ]
