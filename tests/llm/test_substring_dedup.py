import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rostermend.llm import substring_dedup
from rostermend.llm.substring_dedup import remove_repeated_spans
from rostermend.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_records, split_words
from tests.support import to_multiset, capture_write_plans


def reference_substring_dedup(sorted_docs, width):
    seen, results = set(), {}
    for doc_id, text in sorted_docs:
        words, removed = split_words(text), set()
        for i in range(len(words) - width + 1):
            if (window := tuple(words[i : i + width])) in seen:
                removed.update(range(i, i + width))
            seen.add(window)
        remaining = tuple(word for i, word in enumerate(words) if i not in removed)
        results[doc_id, text] = doc_id, len(words), len(removed), remaining
    return results


def assert_matches_reference(docs_df, input_rows, records, width):
    expected = reference_substring_dedup(
        corpus.get_sorted_distinct_docs(docs_df), width
    )
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], tuple(split_words(r["text"])))
        for r in records
    ]
    assert to_multiset(actual) == to_multiset([expected[row] for row in input_rows])


@settings(max_examples=300)
@given(st.lists(st.text("abc", min_size=1, max_size=12), min_size=2, max_size=5))
def test_matching_statistics_give_longest_previously_seen_suffix_lengths(texts):
    passages = [
        (doc_id, 0, 0, " ".join(text).encode()) for doc_id, text in enumerate(texts)
    ]
    automaton = SuffixAutomaton(build_automaton(passages[::2]))
    for doc_id, text in enumerate(texts):
        expected = []
        for end in range(1, len(text) + 1):
            prior_text = "|".join(
                [*texts[:doc_id:2], text[: end - 1] if doc_id % 2 == 0 else ""]
            )
            expected.append(
                max(n for n in range(end + 1) if text[end - n : end] in prior_text)
            )
        assert list(automaton.matching_statistics(passages[doc_id])) == expected


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (20, {}),
        (20, {"shard_words": 300, "most_broadcast_bytes": 0}),
        (5, {"shard_words": 500}),
    ],
    ids=["one shard", "many copied shards", "many broadcast shards"],
)
def test_automaton_dedup_matches_sliding_window_reference(spark, width, options):
    rng = random.Random(width)
    passages = [
        generate_text(seed, size).split()
        for seed, size in enumerate([12, 19, 20, 21, 70, 700])
    ]

    def generate_fragment():
        words = rng.choice(passages)
        noise = rng.choices("ab", k=rng.randint(1, 40))
        return rng.choice(
            [words[:80], words[rng.randrange(len(words)) :], noise, noise]
        )

    rows = [
        (n, " ".join(word for _ in range(5) for word in generate_fragment()))
        for n in range(150)
    ]
    rows += [
        (n, f"{generate_text(n, 9)} {' '.join(passages[1])} {generate_text(n % 40, 9)}")
        for n in range(200, 300)
    ]
    rows += [(400, "la " * 100), (401, "tick tock " * 50)]
    docs_df = documents(spark, rows)
    assert_matches_reference(
        docs_df,
        rows,
        collect_records(remove_repeated_spans(docs_df, width, **options)),
        width,
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text("passage", 20)
    other_passage = generate_text("other", 25)
    rows = [
        (-1, passage),
        (2, f"  Intro:\n{passage.replace(' ', '\t\n')}\nthe\fend "),
        (3, f"{other_passage} one"),
        (3, f"{other_passage} two"),
        (None, passage),
        (200, generate_text("long", 30_000)),
        *corpus.make_edge_case_rows(100),
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, rows), "Spans", "n_removed", "cut"
    )
    records = collect_records(remove_repeated_spans(docs_df))
    corpus.assert_columns_preserved(records)
    assert_matches_reference(docs_df, rows, records, 20)
    by_id = {r["doc_id"]: (r["text"], r["spans"]) for r in records}
    assert by_id[2] == ("  Intro:\nthe\fend ", [{"start": 1, "end": 21}])
    assert by_id[200] == ("", [{"start": 0, "end": 30_000}])
    assert [by_id[n] for n in (100, 101, 102)] == [
        (None, []),
        ("", []),
        (" \n\t\n", []),
    ]


def test_shuffles_once_by_anchor_and_once_by_shard(spark, monkeypatch):
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 30)} {generate_text('shared', 40)}")
            for n in range(5)
        ],
    )
    plans = capture_write_plans(monkeypatch)
    remove_repeated_spans(docs_df, most_broadcast_bytes=0)
    assert "".join(plans).count("Exchange hashpartitioning(anchor") == 1
    assert plans[-1].count("Exchange hashpartitioning(shard") == 1


def test_salts_hot_anchor_with_few_false_positives(spark):
    anchor = when(col("id") % 5 == 0, 0).otherwise(col("id")).alias("anchor")
    salted_df = substring_dedup._salt_hot_anchors(
        spark.range(0, 500_000, 1, 4).select(anchor)
    )
    salted_counts = to_multiset(salted_df.dropna().select("anchor"))
    assert salted_counts[(0,)] == 100_000
    assert salted_counts.total() < 101_000
    assert (
        salted_df.groupBy("anchor", "lot").count().agg(F.max("count")).first()[0]
        < 15_000
    )


@pytest.mark.parametrize("most_broadcast_bytes", [0, 2**25])
def test_splitting_anchors_and_shards_misses_no_duplicates(
    spark, monkeypatch, most_broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "_PIECES_PER_RUN", 2)
    monkeypatch.setattr(substring_dedup, "_SHARES_PER_PARTITION", 100)
    monkeypatch.setattr(substring_dedup, "_STREAMED_BYTES_PER_TASK", 4000)
    duplicate_text = generate_text("copied", 45)
    phrase = generate_text("phrase", 22)
    rows = [(n, duplicate_text) for n in range(60)]
    rows += [
        (n, f"{generate_text(n, 9)} {phrase} {generate_text(n % 7, 9)}")
        for n in range(200, 260)
    ]
    rows += [(300, generate_text("listed often", 40))] * 50 + [
        (0, duplicate_text),
        (None, duplicate_text),
    ] * 20
    rows += [(301, "la " * 100), *corpus.make_edge_case_rows(100)]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeated_spans(docs_df, 20, 500, most_broadcast_bytes)
    assert_matches_reference(docs_df, rows, collect_records(deduplicated_df), 20)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, "too short")]])
def test_empty_corpus_and_short_documents_are_unchanged(spark, rows):
    docs_df = documents(spark, rows)
    assert_matches_reference(
        docs_df, rows, collect_records(remove_repeated_spans(docs_df)), 20
    )
