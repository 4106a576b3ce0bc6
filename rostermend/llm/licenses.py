"""License detection for documents, in a single pass with no shuffle."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    sort_array,
    try_divide,
)

from rostermend.llm.corpus import pack, unpack, to_utf8_bytes
from rostermend.llm.license_templates import NOTICES, PHRASES, Template
from rostermend.llm.template_automaton import TemplateAutomaton, tokenize_words
from rostermend.llm.workers import apply_arrow_udf

_SCAN_SCHEMA = "n_words long, n_covered long, matches array<struct<label: string, start: long, end: long>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES
) -> DataFrame:
    """Scan each ``text`` for licenses, adding ``n_words``, ``matches``, ``labels`` and ``score``.

    A template matches where all its mandatory words appear exactly as written. Each match has a
    ``label``, a ``start`` and an exclusive ``end`` (zero-based word offsets), and matches are sorted
    by those fields. Matches from different templates may overlap. ``labels`` is distinct and
    sorted, and ``score`` is the fraction of words covered by a match.

    A null or empty text has no words, no matches and score 0. Texts are never truncated. Rows are
    scanned independently, so ids and duplicates have no effect and empty input gives empty output.
    Existing columns with the same names as the output columns are replaced.
    """
    automata = [(label, TemplateAutomaton(markup)) for label, markup in templates]
    scanned = pack(
        docs,
        apply_arrow_udf(partial(_scan, automata), _SCAN_SCHEMA, to_utf8_bytes()).alias(
            "scan"
        ),
    )
    return unpack(
        scanned,
        n_words=col("scan.n_words"),
        matches=col("scan.matches"),
        labels=distinct_labels(col("scan.matches")),
        score=coalesce(try_divide("scan.n_covered", "scan.n_words"), lit(0.0)),
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))


def _scan(automata: Sequence[tuple[str, TemplateAutomaton]], text: bytes) -> tuple:
    words = tokenize_words(text)
    distinct_words = set(words)
    matches = sorted(
        {
            (label, start, end)
            for label, automaton in automata
            if automaton.mandatory <= distinct_words
            for start, end in automaton.matches(words)
        }
    )
    covered_positions = {
        position for _, start, end in matches for position in range(start, end)
    }
    return len(words), len(covered_positions), matches
