import math
import random
from collections import Counter

from pyspark.sql import functions as F

from rostermend.llm import quality
from rostermend.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_sketch,
)
from rostermend.llm.text_counts import add_text_counts
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_records, split_words
from tests.support import to_multiset, create_df


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def collect_quality_verdicts(docs_df):
    counts_df = add_text_counts(docs_df)
    return collect_records(
        quality.evaluate_quality(
            counts_df, quality.fit_thresholds(quality.sketch_signals(counts_df))
        )
    )


def test_merged_sketches_equal_global_sketch_and_meet_error_bound(spark):
    rng = random.Random(1)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)])
    df = create_df(spark, "value double", [(value,) for value in [*values, None]])
    partial_sketches = build_sketch(
        df.withColumn("part", F.hash("value") % 5), "value", ["part"]
    )
    assert to_multiset(merge(partial_sketches, [])) == to_multiset(
        build_sketch(df, "value", [])
    )
    quantiles = {"tenth": 0.1, "half": 0.5, "most": 0.99, "all": 1.0}
    estimates = estimate_quantiles(partial_sketches, [], quantiles).first()
    assert estimates.n_values == len(values)
    for name, quantile in quantiles.items():
        exact = values[math.ceil(quantile * len(values)) - 1]
        assert abs(estimates[name] - exact) <= RELATIVE_ERROR * exact


def test_outlier_thresholds_are_fitted_per_source(spark):
    def generate_symbol_text(seed):
        return generate_text(seed, 60).replace(" ", "; $", 45)

    rows = [
        *((n, generate_text(n, 60), "en", "news") for n in range(240)),
        *((n, generate_symbol_text(n), "en", "forum") for n in range(300, 360)),
        *((n, generate_symbol_text(n), None, None) for n in range(400, 460)),
        (1000, generate_symbol_text(1), "en", "news"),
        (1001, generate_text(1, 60).upper(), "en", "forum"),
        (1002, generate_symbol_text(2), "en", "too small for limits of its own"),
        (1003, generate_symbol_text(3), None, "too small for limits of its own"),
        (1004, generate_text(4, 60).upper(), "a rare language", "news"),
        (1005, generate_text(5, 60).replace(" ", "...!!! "), "en", "news"),
        (
            1006,
            " ".join(f"{word} {word}" for word in split_words(generate_text(6, 30))),
            "en",
            "news",
        ),
    ]
    rejected = {
        r["doc_id"]: r["outliers"]
        for r in collect_quality_verdicts(documents(spark, rows))
        if not r["kept"]
    }
    assert rejected == {
        1000: ["symbols"],
        1001: ["capitals"],
        1002: ["symbols"],
        1004: ["capitals"],
        1005: ["word_length", "letters"],
        1006: ["stutters"],
    }


def test_handles_edge_case_rows(spark):
    five_gram = generate_text("five", 5)
    rows = [
        (1, f"{five_gram} {generate_text(1, 40)} {five_gram}"),
        (2, f"{five_gram} {generate_text(1, 39)} {five_gram}"),
        (3, generate_text(2, 10)),
        (4, generate_text(2, 9)),
        (5, "a a a a a a b\n \n \n#<>\r\n#<>\r\n#<>"),
        *corpus.make_edge_case_rows(100),
    ]
    records = collect_quality_verdicts(
        corpus.with_conflicting_columns(
            documents(spark, rows), "KEPT", "n_words", "limits"
        )
    )
    corpus.assert_columns_preserved(records)
    assert len(records) == len(rows)
    for record in records:
        assert compute_expected_counts(record["text"]).items() <= record.items()
    kept_counts = Counter(record["doc_id"] for record in records if record["kept"])
    assert kept_counts == {1: 1, 3: 1, 104: 1, 110: 3, None: 1}
