"""Session settings for tuning partitioning and broadcasts. They do not affect exact results."""

from pyspark.sql import SparkSession

KEY_ROWS_CONF = "spark.likeminded.keyRows"
TILE_ROWS_CONF = "spark.likeminded.tileRows"
BROADCAST_BYTES_CONF = "spark.likeminded.broadcastBytes"


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum rows a task may read for one key before the key is split."""
    return int(spark.conf.get(KEY_ROWS_CONF, "50000"))


def tile_rows(spark: SparkSession) -> int:
    """Return the maximum rows a task may output for one join key before the key is split."""
    return int(spark.conf.get(TILE_ROWS_CONF, "1000000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes of memory, for a table of measured size."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, the minimum parallelism for high fan-out stages."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
