"""Quality rules whose thresholds adapt to each language and source.

A word length that is typical in German is unusual in English, and a symbol ratio that is typical in
a programming forum indicates junk in news text. Each signal's thresholds are therefore IQR fences
(Tukey, 1977) around its group's quartiles, estimated from mergeable sketches. Unlike a percentile
cutoff, a fence rejects nothing in a group that has no outliers.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from rostermend.llm.corpus import pack, unpack
from rostermend.llm.quantile_sketch import estimate_quantiles, build_sketch
from rostermend.llm.text_counts import add_text_counts
from rostermend.operators.joins import lookup
from rostermend.storage.scratch import materialize, materialize_steps

GROUP = ("lang", "source")

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


class Signal(NamedTuple):
    """A quality signal defined as the ratio of two ``TextCounts`` fields.

    ``resolution`` is the minimum interquartile range. Without it, a group in which most documents
    have no digits would reject every document that has one.
    """

    count: str
    per: str
    resolution: float
    can_be_too_low: bool = False
    can_be_too_high: bool = True


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, can_be_too_low=True),
    "letters": Signal(
        "n_letters", "word_chars", 0.06, can_be_too_low=True, can_be_too_high=False
    ),
    "capitals": Signal("n_capitals", "word_chars", 0.04),
    "digits": Signal("n_digits", "word_chars", 0.06),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.125),
    "stutters": Signal("n_stutters", "n_words", 0.06),
}


def sketch_signals(
    text_counts: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal`` over all documents.

    Sketches from several corpora can be merged with ``union``.
    """
    values = array(
        *(
            struct(
                lit(name).alias("signal"),
                try_divide(numerator, denominator).alias("value"),
            )
            for name, (numerator, denominator, *_) in signals.items()
        )
    )
    return build_sketch(
        text_counts.select(*GROUP, inline(values)), "value", [*GROUP, "signal"]
    )


def fit_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute ``limits``, a map from signal to ``low`` and ``high``, per language and source.

    Each limit lies ``iqr_multiplier`` interquartile ranges beyond the nearer quartile. A group with
    fewer than ``min_documents`` falls back to the merged sketches of its language, and a language
    with fewer falls back to those of the corpus.
    """

    def compute_thresholds() -> DataFrame:
        materialized = materialize(sketches, "sketches")

        def estimate_quartiles(name: str, *by: str) -> DataFrame:
            estimates = estimate_quantiles(
                materialized, [*by, "signal"], {"lower": 0.25, "upper": 0.75}
            )
            has_enough_values = col("n_values") >= (min_documents if by else 0)
            quartile_pair = when(has_enough_values, struct("lower", "upper"))
            return estimates.select(*by, "signal", quartile_pair.alias(name))

        levels = lookup(
            estimate_quartiles("own", *GROUP),
            estimate_quartiles("language", "lang"),
            "lang",
            "signal",
        )
        levels = lookup(levels, estimate_quartiles("corpus"), "signal")
        quartiles = coalesce("own", "language", "corpus")
        bounds = coalesce(
            *(
                when(
                    col("signal") == name,
                    _iqr_bounds(quartiles, signal, iqr_multiplier),
                )
                for name, signal in signals.items()
            )
        )
        limits = map_from_entries(collect_list(struct("signal", bounds)))
        return levels.groupBy(*GROUP).agg(limits.alias("limits"))

    return materialize_steps(sketches.sparkSession, "thresholds", compute_thresholds)


def evaluate_quality(
    text_counts: DataFrame,
    thresholds: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the out-of-range signals) and ``kept`` to each document.

    ``base_failed`` flags non-prose regardless of group: fewer than ``MIN_WORDS`` words, or more
    than ``MAX_REPEATED_PERCENT`` of them in repeated windows. Null and empty texts fail this check.
    Limits are inclusive, and a group without thresholds has no outliers. Null is treated as a
    regular language or source. Duplicate rows all count and get the same result. Empty input gives
    empty output, and existing columns with the output names are overwritten.
    """
    df = lookup(pack(text_counts, *GROUP), thresholds, *GROUP)
    row = col("row")

    def flag_outlier(name: str, signal: Signal) -> Column:
        value = try_divide(row[signal.count], row[signal.per])
        limits = col("limits")[name]
        return when((value < limits["low"]) | (value > limits["high"]), name)

    outliers = array_compact(array(*(flag_outlier(*item) for item in signals.items())))
    base_failed = (row["n_words"] < MIN_WORDS) | (
        row["n_repeat_words"] * 100 > row["n_words"] * MAX_REPEATED_PERCENT
    )
    passes_checks = ~base_failed & (size(outliers) == 0)
    return unpack(df, base_failed=base_failed, outliers=outliers, kept=passes_checks)


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Fit thresholds on all documents and return those that pass ``evaluate_quality``, unchanged.

    Text counts are computed twice, for fitting and for evaluation, to avoid materializing texts.
    """
    text_counts = add_text_counts(
        docs.select(struct("*").alias("document"), "text", *GROUP)
    )
    thresholds = fit_thresholds(sketch_signals(text_counts))
    return evaluate_quality(text_counts, thresholds).filter("kept").select("document.*")


def _iqr_bounds(quartiles: Column, signal: Signal, iqr_multiplier: float) -> Column:
    lower = quartiles["lower"]
    upper = quartiles["upper"]
    margin = greatest(upper - lower, lit(signal.resolution)) * iqr_multiplier
    return struct(
        when(lit(signal.can_be_too_low), lower - margin).alias("low"),
        when(lit(signal.can_be_too_high), upper + margin).alias("high"),
    )
