"""Data skew handling: hot key detection and salted joins."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from smeltery import settings
from smeltery.sources.folders import Folder

HotKeys = tuple[int, ...]
"""The 64-bit hashes of the hot keys. They affect only partitioning, never a job's results."""

# Any key outside the top 10,000 holds under 0.01% of the rows, so it needs no skew handling.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 1_000
_MAX_SALT_BUCKETS = 4_096

# The typical size of a Parquet row group, which a scan cannot split further.
_BYTES_PER_SCAN_TASK = 128 << 20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive work if the input files yield fewer scan tasks than cores."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    total_bytes = sum(Folder(spark, unquote(path)).count_bytes() for path in files)
    return (
        df.repartition(num_cores)
        if total_bytes < num_cores * _BYTES_PER_SCAN_TASK
        else df
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Return hashes of the keys, including null, with more rows than the ``hotKeyRows`` setting.

    Counts are estimated from a sample, as in Spark's range partitioning. The scan is skipped if
    `row_count` shows that no key can be hot.
    """
    threshold = settings.hot_key_rows(df.sparkSession)
    if row_count is not None and row_count <= threshold:
        return ()
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max(threshold, 1))
    hot_keys_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
    )
    return tuple(row.key for row in hot_keys_df.collect())


def is_hot_key(keys: Sequence[str], hot: HotKeys) -> Column:
    """Return a predicate that is true for rows with a hot key."""
    return xxhash64(*keys).isin(*hot)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    table_rows: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join a possibly skewed `df` to `lookup_df`, which must have one row per join key.

    The lookup table is broadcast only if its row count, `table_rows`, is within the
    ``broadcastRows`` setting. Otherwise both sides are shuffled: hot keys are salted, and their
    lookup rows are replicated to every salt bucket.

    Detecting hot keys evaluates `df` an extra time; pass `hot` if they can be found more cheaply.
    """
    keys = list(keys)
    spark = df.sparkSession
    if table_rows is not None and table_rows <= settings.broadcast_rows(spark):
        return df.join(broadcast(lookup_df), keys, "left")
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(lookup_df, keys, "left")
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(f"both sides of a lookup must give {keys} the same types")

    num_buckets = min(4 * settings.shuffle_partitions(spark), _MAX_SALT_BUCKETS)
    is_hot = is_hot_key(keys, hot)
    # Hashing the partition id spreads exact duplicates. Unlike a random salt, it is retry-safe.
    salt = pmod(F.hash(*df.columns, spark_partition_id()), lit(num_buckets))
    all_salts = sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0))
    salted_df = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", explode(all_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")
