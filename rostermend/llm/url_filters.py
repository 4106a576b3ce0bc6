"""Filter URLs with a curated allow/block list and mined association rules, without Python UDFs.

FP-growth finds the sets of URL tokens associated with a label. Those that meet the support and
confidence thresholds become rules, and each URL is classified by its highest-confidence matching
rule (Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining", 1998).
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from rostermend.llm.association_rules import mine_class_rules, match_rules
from rostermend.llm.corpus import pack, unpack
from rostermend.operators.joins import lookup
from rostermend.storage.scratch import materialize, materialize_steps

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_SEPARATORS = r"[^\p{L}\p{N}]+"


class ListRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_list_rules(pages_df: DataFrame, rules: Sequence[ListRule]) -> DataFrame:
    """Add the ``host``, ``path``, longest matching ``rule`` and its ``verdict`` for each ``url``.

    The host follows the first ``://``, with A-Z lowercased. A null URL, or one without ``://``, has
    an empty host and path. If no rule matches, ``rule`` and ``verdict`` are null. Ties go to the
    rule listed first. Existing columns with these names are replaced.
    """
    packed_df = pack(
        pages_df,
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*match_exprs, lit(None).cast("array<string>"))
    return unpack(
        packed_df, "host", "path", rule=longest_match[0], verdict=longest_match[1]
    )


def url_tokens() -> Column:
    """Return the distinct tokens of ``url``, prefixed by URL component, e.g. ``host:casino``."""

    def tokenize_part(name: str, group: int) -> Column:
        words = array_remove(
            split(_ascii_lower(_extract_url_part(group)), _SEPARATORS), ""
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    parts = (
        tokenize_part("host", 1),
        tokenize_part("path", 2),
        tokenize_part("query", 3),
    )
    return array_distinct(concat(*parts))


def mine_rules(
    labeled_df: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_urls: int = 10,
    widest_basket: int = 10,
) -> DataFrame:
    """Mine rules (``tokens``, ``verdict``, ``confidence``, ``support``) from all labeled rows.

    ``labeled_df`` has ``url`` and ``verdict`` columns. Verdicts other than allow or block are
    ignored, and duplicate rows are counted. A rule must hold for at least a ``min_support``
    fraction of the rows and at least ``min_urls`` rows. It is pruned if dropping one of its tokens
    does not reduce confidence. ``tokens`` is sorted rarest first. The result is empty if there are
    no labeled rows.

    Every token of every URL is counted. ``widest_basket`` only selects the counting strategy for
    URLs with more than that many frequent tokens (see ``llm.association_rules``) and does not
    affect the result.
    """
    spark = labeled_df.sparkSession

    def build_rules() -> DataFrame:
        urls_df = labeled_df.filter(col("verdict").isin(ALLOW, BLOCK))
        row_id = monotonically_increasing_id().alias("serial")
        urls_df = materialize(
            urls_df.select(row_id, url_tokens().alias("tokens"), "verdict"), "urls"
        )
        n_rows = max(urls_df.count(), 1)
        min_count = max(min_urls, min_support * n_rows)
        tokens_df = urls_df.select(
            "serial", "verdict", explode("tokens").alias("token")
        )
        token_counts_df = tokens_df.groupBy("token").agg(count("*").alias("n_urls"))
        frequent_tokens_df = materialize(
            token_counts_df.filter(col("n_urls") >= min_count), "tokens"
        )
        baskets = tokens_df.join(frequent_tokens_df, "token").groupBy(
            "serial", "verdict"
        )
        baskets = baskets.agg(sort_array(collect_list("token")).alias("tokens"))
        rules_df = mine_class_rules(
            materialize(baskets, "baskets"), min_count, min_confidence, widest_basket
        )
        return _index_by_rarest_token(rules_df, frequent_tokens_df, n_rows)

    return materialize_steps(spark, "url-rules", build_rules)


def apply_mined_rules(pages_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``mined_rule``, ``mined_verdict`` and ``confidence`` from the best rule for each ``url``.

    Rules are indexed by their rarest token, so each is only checked against URLs with that token.
    Matches are ranked by highest confidence, highest support, fewest tokens, then allow before
    block. Unmatched and null URLs get nulls. Duplicate URLs are matched once and get the same
    result. Existing columns with these names are replaced.
    """
    urls_df = pages_df.select("url").distinct().select("url", url_tokens().alias("own"))
    sort_key = struct(
        -col("confidence"),
        -col("support"),
        size("tokens"),
        "verdict",
        "tokens",
        "confidence",
    )
    best_matches_df = (
        match_rules(urls_df, rules_df).groupBy("url").agg(F.min(sort_key).alias("best"))
    )
    best_matches_df = materialize(best_matches_df, "url-matches")
    return unpack(
        lookup(pack(pages_df, "url"), best_matches_df, "url"),
        mined_rule=array_join("best.tokens", " "),
        mined_verdict=col("best.verdict"),
        confidence=col("best.confidence"),
    )


def classify_urls(
    pages_df: DataFrame, list_rules: Sequence[ListRule], mined_rules_df: DataFrame
) -> DataFrame:
    """Set ``verdict`` from the list rules, falling back to the mined rules and then to allow."""
    classified_df = apply_list_rules(
        apply_mined_rules(pages_df, mined_rules_df), list_rules
    )
    return classified_df.withColumn(
        "verdict", coalesce("verdict", "mined_verdict", lit(ALLOW))
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PARTS, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _index_by_rarest_token(
    rules_df: DataFrame, frequent_tokens_df: DataFrame, n_rows: int
) -> DataFrame:
    sorted_tokens = sort_array(collect_list(struct("n_urls", "token")))["token"]
    return (
        rules_df.withColumn("token", explode("tokens"))
        .join(frequent_tokens_df, "token")
        .groupBy(col("tokens").alias("premise"), "verdict", "confidence", "freq")
        .agg(sorted_tokens.alias("tokens"))
        .select(
            "tokens", "verdict", "confidence", (col("freq") / n_rows).alias("support")
        )
    )
