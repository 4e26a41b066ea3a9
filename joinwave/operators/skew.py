"""Mitigate join skew by salting hot join keys to spread their rows across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType, VariantType

from joinwave.functions.columns import (
    col,
    equi_join_condition,
    numbered_names,
    alias_columns,
)
from joinwave.settings import HOT_VALUE_ROWS
from joinwave.sources.scratch import MaterializedTable, materialize

# Expected number of sampled rows for a value right at the hot threshold.
_EXPECTED_HITS = 100

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4


def may_be_hot(spark: SparkSession, *row_counts: int | None) -> bool:
    """Return whether any row count is unknown or large enough for its table to contain a hot value."""
    return None in row_counts or max(row_counts, default=0) > HOT_VALUE_ROWS.of(spark)


@dataclass(frozen=True)
class HotValues:
    """The frequent values on one side of a join, each with the number of salts that it needs.

    ``scatter`` the skewed side, ``replicate`` the other, and add the salt to the join key: each
    matching pair of rows is still joined exactly once. All other values get salt 0.
    """

    values: MaterializedTable

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> HotValues | None:
        """Detect hot values by sampling the join columns. Undetected values are still joined, just unsalted."""
        spark = df.sparkSession
        rows_per_salt = HOT_VALUE_ROWS.of(spark)
        fraction = min(1.0, _EXPECTED_HITS / rows_per_salt)
        max_salts = _SALTS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = F.least(
            F.ceil(F.count("*") / (fraction * rows_per_salt)), F.lit(max_salts)
        )

        join_aliases = numbered_names("_hot", len(columns))
        sample_df = df.select(alias_columns(columns, join_aliases)).sample(
            fraction=fraction, seed=0
        )
        hot_values = materialize(
            sample_df.groupBy(join_aliases)
            .agg(num_salts.alias("_salts"))
            .filter("_salts > 1")
        )
        return cls(hot_values) if hot_values.count else None

    def scatter(
        self, df: DataFrame, columns: Sequence[str], salt_column: str
    ) -> DataFrame:
        """Assign one salt to each row with a hot value.

        The salt is a hash of the row's values and its partition ID, so exact duplicates are spread out too.
        It does not depend on row order or randomness, so a retried task assigns the same salts.
        """
        join_aliases = numbered_names("_hot", len(columns))
        # Salt nulls like any other value, since outer joins keep rows with null join keys.
        is_hot = equi_join_condition(zip(columns, join_aliases), null_matches_null=True)
        row_hash = F.xxhash64(
            F.spark_partition_id(),
            *[col(field.name) for field in df.schema if _is_hashable(field)],
        )
        salt = F.when(
            F.col("_salts").isNotNull(), F.pmod(row_hash, F.col("_salts")) + 1
        ).otherwise(0)
        marked_df = df.join(self.values.for_join(), is_hot, "left")
        return marked_df.withColumn(salt_column, salt).drop("_salts", *join_aliases)

    def replicate(
        self, df: DataFrame, columns: Sequence[str], salt_column: str
    ) -> DataFrame:
        """Replicate each row that matches a hot value once per salt."""
        join_aliases = numbered_names("_hot", len(columns))
        all_salts = F.coalesce(F.sequence(F.lit(1), F.col("_salts")), F.array(F.lit(0)))
        marked_df = df.join(
            self.values.for_join(),
            equi_join_condition(zip(columns, join_aliases)),
            "left",
        )
        return marked_df.withColumn(salt_column, F.explode(all_salts)).drop(
            "_salts", *join_aliases
        )


def _is_hashable(field: StructField) -> bool:
    if isinstance(field.dataType, StructType):
        return all(map(_is_hashable, field.dataType))
    return isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
