import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostermend.llm.line_dedup import dedup_lines, within_edits
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_records


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(row[-1] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return row[-1]


def mutate_line(rng, line):
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=500)
@given(st.text("ab😀", max_size=7), st.text("ab😀", max_size=7), st.integers(0, 3))
def test_within_edits_matches_levenshtein_distance(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "",
        "a",
        "ab",
        "aaaaaa",
        "abababab",
        *(generate_text(seed, 3) for seed in range(25)),
    ]
    texts = [
        "\n".join(mutate_line(rng, rng.choice(base_lines)) for _ in range(5))
        for _ in range(50)
    ]
    seen_lines, expected = [], {}
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or all(
                levenshtein(line, seen) > max_edits for seen in seen_lines
            ):
                retained_lines.append(line)
            seen_lines += [line] if line.strip() else []
        expected[doc_id] = "\n".join(retained_lines)
    actual = dedup_lines(documents(spark, enumerate(texts)), max_edits)
    assert dict(actual.select("doc_id", "text").collect()) == expected


def test_handles_edge_case_rows(spark):
    long_line = generate_text("line", 20_000)
    rows = [
        (1, f"Sign up today\n\n \nSign up today!\n\n \nSign pu today\n{long_line}"),
        (2, "Sign up today!!"),
        (3, f"own line\n{long_line[:70_000]}#{long_line[70_000:]}\n{'x' * 199_999}"),
        (None, "Sign up today\nunnumbered"),
        *corpus.make_edge_case_rows(100),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "N_LINES", "removed_lines"
    )
    actual = collect_records(dedup_lines(docs))
    corpus.assert_columns_preserved(actual)
    assert len(actual) == len(rows)
    assert {
        r["doc_id"]: (r["removed_lines"], r["text"])
        for r in actual
        if r["removed_lines"]
    } == {
        1: ([3], f"Sign up today\n\n \n\n \nSign pu today\n{long_line}"),
        2: ([0], ""),
        3: ([1], f"own line\n{'x' * 199_999}"),
        103: ([0], ""),
        None: ([0], "unnumbered"),
    }
    unchanged_rows = [
        (r["doc_id"], r["text"]) for r in actual if not r["removed_lines"]
    ]
    assert all(row in rows for row in unchanged_rows)
    assert {r["n_lines"] for r in actual if r["text"] is None} == {0}


def test_lines_shorter_than_min_chars_are_not_deduplicated(spark):
    actual = dedup_lines(
        documents(spark, [(1, "}\n}\nreturn\nreturn")]), max_edits=0, min_chars=3
    )
    assert actual.first().text == "}\n}\nreturn"
