import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostermend.llm.license_templates import NOTICES
from rostermend.llm.licenses import scan_licenses
from rostermend.llm.template_automaton import TemplateAutomaton, tokenize_words
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_records

AUTOMATA = [(label, TemplateAutomaton(markup)) for label, markup in NOTICES]


@settings(max_examples=400)
@given(st.text("abcd", max_size=12))
@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("[[a]] b <<x 1-2>> c [[d [[a]] ]]", "a?b.{1,2}c(da?)?"),
        ("<<x 0-2>> a {{b c | c | [[d]] }} a", ".{0,2}a(bc|c|d?)a"),
        ("a <<x 2-3>> [[ {{b | c <<y 1-1>>}} ]]", "a.{2,3}(b|c.)?"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern, text):
    offsets = range(len(text) + 1)
    spans = [
        (s, e)
        for s in offsets
        for e in offsets
        if s < e and re.fullmatch(pattern, text[s:e])
    ]
    maximal_spans = [
        (s, e) for s, e in spans if sum(a <= s and e <= b for a, b in spans) == 1
    ]
    assert (
        list(TemplateAutomaton(markup).matches([c.encode() for c in text]))
        == maximal_spans
    )


@pytest.mark.parametrize(
    "markup", ["a [[b", "a ]]", "a {{b | c", "a | b", "a <<x>>", "[[a]]", ""]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        (
            "This little tool is DISTRIBUTED under the terms of\nthe MIT licence",
            ["mit"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        (
            "Available under a Creative Commons Attribution-ShareAlike 4.0 License",
            ["cc-by-sa-4.0"],
        ),
        (
            "Released under the GNU Lesser General Public License, version 3",
            ["lgpl-3.0"],
        ),
        (
            # The company name is fictional.
            "Neither the name of Oak & Ash Ltd. nor the names of its contributors may be used to "
            "endorse or promote products derived from this software without specific prior "
            "written permission.",
            ["bsd-3-clause"],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Released under the modified MIT License", []),
    ],
)
def test_notice_matches_only_with_all_required_words(text, labels):
    words = tokenize_words(text.encode())
    assert [
        label for label, automaton in AUTOMATA if list(automaton.matches(words))
    ] == labels


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "Licensed under CC_BY 4.0, ÄLL rights reserved"),
        (2, f"{generate_text(1, 50_000)} ALL\x00rights...reserved"),
        *corpus.make_edge_case_rows(100),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows), "Labels", "score")
    actual = collect_records(scan_licenses(docs))
    corpus.assert_columns_preserved(actual)
    assert len(actual) == len(rows)
    spans = {
        r["doc_id"]: [tuple(match.values()) for match in r["matches"]] for r in actual
    }
    assert spans.pop(1) == [("cc-by", 2, 4), ("cc-by-4.0", 0, 6)]
    assert spans.pop(2) == [("reserved", 50_000, 50_003)]
    assert not any(spans.values())
    assert sorted({r["score"] for r in actual}) == [0, 3 / 50_003, 6 / 9]
    assert {r["n_words"] for r in actual if not r["text"]} == {0}
