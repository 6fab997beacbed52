"""Tests that all duplicate keys are found and that hot keys are spread across partitions."""

from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from cashtide.llm.shuffles import SHUFFLE_CLEANUP, find_duplicate_keys, settled
from tests.support import collect_sorted_rows


def test_hot_key_is_spread_across_partitions_with_same_home_value(
    spark, fixed_partitions
):
    def extract_keys(df):
        return df.selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 300 THEN id div 3 ELSE id END AS key",
        )

    duplicates_df = find_duplicate_keys(
        spark.range(30_000, numPartitions=16), extract_keys, col("id")
    )
    records = collect_sorted_rows(
        duplicates_df.select("key", "home", "frequency", spark_partition_id())
    )
    assert [record[:3] for record in records[10_000:]] == [
        (n // 2, n // 2 * 3 + 1, 2) for n in range(200)
    ]
    assert len({record[:3] for record in records[:10_000]}) == 1
    assert max(Counter(record[3] for record in records).values()) < 5000


def test_materialized_table_reads_from_storage_and_preserves_session_config(spark):
    result_df = settled(spark.range(10).repartition(2))
    assert result_df.inputFiles()
    assert result_df.count() == 10
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
