"""Performance tuning thresholds, read from the Spark session config. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold, in measured uncompressed bytes. Larger tables are shuffled.
BROADCAST_BYTES = Setting("spark.joinwave.broadcastBytes", 64 * _MIB)

# Broadcast tables are collected to the driver again for each query. Above this size, a table is broadcast
# only if a Bloom filter cannot be used instead and the broadcast avoids a much larger shuffle.
SMALL_TABLE_BYTES = Setting("spark.joinwave.lightBytes", _MIB)

# A join key value with more rows than this is treated as skewed and spread across multiple tasks.
HOT_VALUE_ROWS = Setting("spark.joinwave.hotValueRows", 250_000)
