from collections import defaultdict
from itertools import accumulate

from pyspark.sql.functions import col, lit, spark_partition_id

from rostermend.llm.prefix_sums import prefix_sums, ranks
from rostermend.session import configured
from tests.support import to_multiset, create_df

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_prefix_sums_span_range_partitions_and_reset_per_group(spark):
    rows = [([None, "hot", "hot", "rare"][i % 4], i // 8) for i in range(600)]
    amounts = defaultdict(list)
    for group, amount in rows:
        amounts[group].append(amount)
    expected_sums = [
        (group, amount, prefix_sum)
        for group, group_amounts in amounts.items()
        for amount, prefix_sum in zip(
            group_amounts, accumulate(group_amounts, initial=0)
        )
    ]
    with configured(spark, MANY_PARTITIONS_CONF):
        df = create_df(spark, "name string, amount int", rows)
        assert to_multiset(
            prefix_sums(df, col("amount"), ["name"], ["amount"])
        ) == to_multiset(expected_sums)
        expected_ranks = [
            (name, amount, i)
            for name in amounts
            for i, amount in enumerate(amounts[name])
        ]
        assert to_multiset(ranks(df, ["name"], ["amount"])) == to_multiset(
            expected_ranks
        )


def test_ranking_identical_rows_in_one_group_is_distributed_across_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 4).select(lit("hot").alias("name"))
    with configured(spark, MANY_PARTITIONS_CONF):
        ranked_df = ranks(skewed_df, ["name"], [])
        actual = ranked_df.withColumn("task", spark_partition_id()).toArrow()
    assert sorted(actual["before"].to_pylist()) == list(range(8000))
    assert max(actual["task"].value_counts().field("counts").to_pylist()) < 8000 / 3
