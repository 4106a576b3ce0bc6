"""Compute character, word and line statistics in a single pass, without a shuffle."""

import sys
import unicodedata
from functools import cache, partial
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rostermend.llm.corpus import pack, unpack, to_utf8_bytes
from rostermend.llm.fingerprints import RollingHasher
from rostermend.llm.workers import apply_arrow_udf, share

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_OTHER, _SPACE, _SYMBOL, _DIGIT, _CAPITAL, _LETTER = _KINDS = range(6)


class TextCounts(NamedTuple):
    """Statistics for one text. Words are split on ASCII whitespace; characters are code points.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any ``REPEAT_WINDOW``-word n-gram that occurs more than once.
    ``n_stutters`` counts words that are identical to the previous word.
    """

    n_words: int
    word_chars: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_symbols: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int
    n_stutters: int


def add_text_counts(docs_df: DataFrame) -> DataFrame:
    """Add or replace the ``TextCounts`` columns, computed over the full ``text`` (0 for null)."""
    compute_counts = partial(
        _compute_text_counts, share(docs_df.sparkSession, _build_char_class_table())
    )
    ddl = ", ".join(f"{name} long" for name in TextCounts._fields)
    packed_df = pack(
        docs_df, apply_arrow_udf(compute_counts, ddl, to_utf8_bytes()).alias("counts")
    )
    return unpack(
        packed_df, **{name: col("counts")[name] for name in TextCounts._fields}
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Combining marks count as letters because many scripts depend on them.
    """
    class_by_category = {"Lu": _CAPITAL, "Nd": _DIGIT} | dict.fromkeys(
        ("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), _LETTER
    )
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.array(
        [class_by_category.get(category, _OTHER) for category in categories], np.uint8
    )
    char_classes[list(b" \t\n\v\f\r")] = _SPACE
    char_classes[list(SYMBOLS.encode())] = _SYMBOL
    return char_classes


def _compute_text_counts(kinds: Broadcast, text: bytes) -> TextCounts:
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    class_counts = np.bincount(
        kinds.value.take(code_points), minlength=len(_KINDS)
    ).tolist()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(code_points) - class_counts[_SPACE],
        n_letters=class_counts[_LETTER] + class_counts[_CAPITAL],
        n_capitals=class_counts[_CAPITAL],
        n_digits=class_counts[_DIGIT],
        n_symbols=class_counts[_SYMBOL],
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_stutters=sum(map(eq, words, words[1:])),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = RollingHasher.of_words(words).windows(REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
