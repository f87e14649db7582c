"""Salted join of a potentially skewed DataFrame to a lookup table that is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from txnscore.operators.running import get_rows_per_range

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 50


def look_up(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join to a lookup table with unique keys, salting hot keys to spread their rows across all tasks.

    Hot keys are detected from a small sample. Their rows are salted, and the matching lookup row is replicated
    once per salt value.
    """
    spark = df.sparkSession
    skew_threshold = get_rows_per_range(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / skew_threshold)
    sample_counts = (
        df.select(join_key)
        .dropna()
        .sample(fraction=fraction, seed=1)
        .groupBy(join_key)
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") > fraction * skew_threshold)
        .orderBy(desc("count"))
        .head(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df.join(lookup_df, join_key)

    is_hot = col(join_key).isin([row[join_key] for row in hot_keys])
    num_salts = when(
        is_hot, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ).otherwise(1)
    # Hashing the partition ID spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*df.columns, spark_partition_id()), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt")
