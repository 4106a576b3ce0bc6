"""Mine class association rules from token sets, with exact counts. No Python runs on executors.

A *basket* is a row with a unique ``serial``, its sorted ``tokens`` and a class label (``verdict``).
An *antecedent* is a sorted combination of tokens.

FP-growth enumerates every subset of a frequent itemset, which is intractable if a basket is both
wide and frequent. It therefore runs only on narrow baskets, and its counts are exact for every
antecedent that occurs in no wide basket. The remaining antecedents are mined Apriori-style over all
baskets, extending by one token only while confidence can still improve. Together, the two methods
produce the same rules as exhaustive enumeration.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
)

from rostermend.operators.rows import union_by_name
from rostermend.session import task_count
from rostermend.storage.scratch import materialize

# Distinguishes the class label from other FP-growth items. Tokens must not start with it.
_VERDICT_PREFIX = "=>"


def mine_class_rules(
    baskets: DataFrame, min_count: float, min_confidence: float, wide_threshold: int
) -> DataFrame:
    """Mine rules (``tokens``, ``verdict``, ``freq``, ``confidence``) with ``freq >= min_count``.

    A rule is pruned unless each of its tokens improves confidence. ``baskets`` is scanned several
    times, so it should be materialized. Baskets with more than ``wide_threshold`` tokens are wide.
    """
    baskets = baskets.withColumn("is_wide", size("tokens") > wide_threshold)
    basket_counts = dict(baskets.groupBy("is_wide").count().collect())
    rules = _mine_with_fp_growth(
        baskets.filter("NOT is_wide"), basket_counts.get(False, 0), min_count
    )
    if True in basket_counts:
        wide_baskets = (
            baskets.filter("is_wide").select(col("tokens").alias("own")).distinct()
        )
        undercounted = match_rules(wide_baskets, rules).select("tokens").distinct()
        exact_rules = rules.join(undercounted, "tokens", "left_anti")
        rules = materialize(
            union_by_name([exact_rules, _mine_with_apriori(baskets, min_count)]),
            "rules",
        )
    confidence = col("confidence")
    return _prune_by_improvement(
        rules.filter(confidence >= min_confidence), rules, confidence, "verdict"
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``own`` array.

    Each rule's first token is the join key, so it is only compared with rows containing that token.
    """
    indexed_rules = rules.withColumn("token", col("tokens")[0])
    candidates = df.withColumn("token", explode("own")).join(indexed_rules, "token")
    return candidates.filter(size(array_except("tokens", "own")) == 0)


def _mine_with_fp_growth(
    baskets: DataFrame, n_baskets: int, min_count: float
) -> DataFrame:
    """Mine all frequent rules in these baskets, regardless of confidence."""
    items = array_append("tokens", concat(lit(_VERDICT_PREFIX), "verdict"))
    fp_growth = FPGrowth(
        minSupport=min(1.0, max(min_count - 0.5, 0.0) / max(n_baskets, 1)),
        numPartitions=task_count(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(baskets.select(items.alias("items"))).freqItemsets
    label_items = F.filter("items", lambda item: item.startswith(_VERDICT_PREFIX))
    counts = itemsets.filter(col("freq") >= min_count).select(
        sort_array(array_except("items", label_items)).alias("tokens"),
        substr(get(label_items, 0), lit(len(_VERDICT_PREFIX) + 1)).alias("verdict"),
        "freq",
    )
    counts = materialize(counts.filter(size("tokens") > 0), "itemsets")
    antecedents = counts.filter(isnull("verdict")).select(
        "tokens", col("freq").alias("n_fitting")
    )
    return _counts_to_rules(counts.dropna(subset="verdict").join(antecedents, "tokens"))


def _mine_with_apriori(baskets: DataFrame, min_count: float) -> DataFrame:
    """Mine frequent rules whose antecedent occurs in a wide basket, pruning some redundant ones early.

    An antecedent is not extended if all its baskets have the same label. It is dropped if removing
    one of its tokens leaves its support unchanged, since the same then holds for every extension.
    """
    weighted_baskets = baskets.groupBy("tokens", "verdict", "is_wide").agg(
        F.min("serial").alias("serial"), count("*").alias("n_baskets")
    )
    items = materialize(
        weighted_baskets.withColumn("token", explode("tokens")).drop("tokens"), "items"
    )
    occurrences = items.withColumn("tokens", array("token")).drop("token")
    levels = [
        materialize(_count_frequent_antecedents(occurrences, min_count), "premises")
    ]
    while not (frontier := levels[-1].filter(size("verdicts") > 1)).isEmpty():
        occurrences = (
            materialize(occurrences.join(frontier, "tokens", "left_semi"), "held")
            .join(items.select("serial", "token"), "serial")
            .filter(col("token") > element_at("tokens", -1))
            .withColumn("tokens", array_append("tokens", col("token")))
            .drop("token")
        )
        next_level = _prune_by_improvement(
            _count_frequent_antecedents(occurrences, min_count),
            frontier,
            -col("n_fitting"),
        )
        levels.append(materialize(next_level, "premises"))
    rules = union_by_name(levels).select("tokens", "n_fitting", inline("verdicts"))
    return _counts_to_rules(rules.filter(col("freq") >= min_count))


def _count_frequent_antecedents(occurrences: DataFrame, min_count: float) -> DataFrame:
    """Count labels (``verdicts``) and support (``n_fitting``) of frequent antecedents seen in a wide basket."""
    label_counts = occurrences.groupBy("tokens", "verdict").agg(
        F.sum("n_baskets").alias("freq"), bool_or("is_wide").alias("is_wide")
    )
    antecedents = label_counts.groupBy("tokens").agg(
        collect_list(struct("verdict", "freq")).alias("verdicts"),
        F.sum("freq").alias("n_fitting"),
        (bool_or("is_wide") & (F.max("freq") >= min_count)).alias("is_wanted"),
    )
    sorted_labels = sort_array("verdicts").alias("verdicts")
    return antecedents.filter("is_wanted").select("tokens", sorted_labels, "n_fitting")


def _counts_to_rules(counts: DataFrame) -> DataFrame:
    confidence = (col("freq") / col("n_fitting")).alias("confidence")
    return counts.select("tokens", "verdict", "freq", confidence)


def _prune_by_improvement(
    candidates: DataFrame, baseline: DataFrame, score: Column, *join_keys: str
) -> DataFrame:
    """Keep single tokens, and candidates whose immediate subsets all have a lower score in ``baseline``."""
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    subset_scores = baseline.select(
        col("tokens").alias("shorter"), *join_keys, score.alias("rival")
    )
    pairs = candidates.withColumn("shorter", explode(subsets))
    pairs = pairs.join(subset_scores, ["shorter", *join_keys], "left")
    improves = (size("shorter") == 0) | (score > col("rival")).eqNullSafe(True)
    flagged = pairs.groupBy(*candidates.columns).agg(bool_and(improves).alias("gains"))
    return flagged.filter("gains").drop("gains")
