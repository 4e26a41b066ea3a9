"""Change logs, which record the keys that changed in a module and when they changed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, TimestampNTZType, TimestampType

from joinwave.errors import SchemaError
from joinwave.functions.columns import col, require_columns


@dataclass(frozen=True, eq=False)
class ChangeLog:
    """A module's change log, backed by a batch or streaming DataFrame.

    Each row records only the key and timestamp of an insert, update or delete. Rows may be
    duplicated or arrive late, and either column may be null.
    """

    module: str
    rows: DataFrame
    key: str
    time: str = "update_ts"

    def __post_init__(self) -> None:
        label = f"the change log of {self.module}"
        require_columns(self.rows, [self.key, self.time], label)
        if not isinstance(self.rows.schema[self.key].dataType, AtomicType):
            raise SchemaError(f"{label}: {self.key} must hold single values")
        if not isinstance(
            self.rows.schema[self.time].dataType, (TimestampType, TimestampNTZType)
        ):
            raise SchemaError(f"{label}: {self.time} must be a timestamp")

    def between(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> ChangeLog:
        """Filter the log to the half-open interval ``[since, until)``, so consecutive windows never overlap."""
        df = self.rows
        if since is not None:
            df = df.filter(col(self.time) >= self.instant(since))
        if until is not None:
            df = df.filter(col(self.time) < self.instant(until))
        return replace(self, rows=df)

    def instant(self, timestamp: datetime) -> Column:
        """Build a literal of the time column's type, allowing predicate pushdown regardless of Python's time zone."""
        return F.lit(timestamp.isoformat(sep=" ")).cast(
            self.rows.schema[self.time].dataType
        )


def build_change_feed(logs: Iterable[ChangeLog]) -> DataFrame:
    """Union the logs into one feed with columns ``module``, ``pk`` (the key cast to string) and ``update_ts``."""
    feed_dfs = [
        log.rows.select(
            F.lit(log.module).alias("module"),
            col(log.key).cast("string").alias("pk"),
            col(log.time).alias("update_ts"),
        )
        for log in logs
    ]
    return reduce(DataFrame.unionByName, feed_dfs)


def get_valid_changes(
    logs: Iterable[ChangeLog],
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the change feed rows in the window that have a non-null key and timestamp."""
    return build_change_feed(log.between(since, until) for log in logs).filter(
        F.col("pk").isNotNull() & F.col("update_ts").isNotNull()
    )


def get_changes_since(
    logs: Iterable[ChangeLog], since: datetime, until: datetime | None = None
) -> DataFrame:
    """Return ``module`` and ``pk`` for each log row in the window, including duplicates and null keys."""
    return build_change_feed(log.between(since, until) for log in logs).drop(
        "update_ts"
    )


def seed_keys(
    logs: Iterable[ChangeLog], since: datetime, until: datetime | None = None
) -> DataFrame:
    """Return the distinct keys logged in the window, which seed change propagation."""
    return get_valid_changes(logs, since, until).select("module", "pk").distinct()
