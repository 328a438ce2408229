"""Distributed exact medians. Spark's built-in ``median`` collects each group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from picmill.runtime import checkpoint


def aggregate_with_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and the exact ``median`` of the non-null ``value_col`` for each group.

    Rows are pre-aggregated by value, so ``aggregates`` run on one row per distinct value, with its
    row count in ``weight``. The counts are range-partitioned, and cumulative partition totals locate
    each group's median, so only the partitions that contain it are ranked.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("weight"))
    # Range boundaries are sampled, so checkpoint to keep partition IDs stable when they are reused.
    partitioned = checkpoint(
        value_counts.repartitionByRange(*group_cols, value_col).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("group", F.struct(*group_cols, F.lit(0)))

    def contains_median(last_rank: Column, row_count: Column) -> Column:
        return (2 * last_rank >= F.col("total")) & (
            2 * (last_rank - row_count) <= F.col("total")
        )

    group_window = Window.partitionBy("group")
    median_partitions = (
        partitioned.groupBy("group", "slice")
        .agg(F.sum("weight").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn("through", F.sum("size").over(group_window.orderBy("slice")))
        .filter(contains_median(F.col("through"), F.col("size")))
    )
    partition_window = Window.partitionBy("group", "slice").orderBy(value_col)
    last_rank = (
        F.col("through") - F.col("size") + F.sum("weight").over(partition_window)
    )
    middle_value = F.col(value_col).cast("double")
    medians = (
        partitioned.join(median_partitions, ["group", "slice"])
        .withColumn("last_rank", last_rank)
        .filter(contains_median(F.col("last_rank"), F.col("weight")))
        .groupBy("group")
        .agg((F.min(middle_value) / 2 + F.max(middle_value) / 2).alias("median"))
    )
    if not group_cols:
        return partitioned.agg(*aggregates).withColumn(
            "median", medians.select("median").scalar()
        )
    return (
        partitioned.groupBy("group", *group_cols)
        .agg(*aggregates)
        .join(medians, "group")
        .drop("group")
    )
