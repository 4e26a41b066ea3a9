"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss, and its size is measured during
the write. The library only broadcasts tables of known size.
"""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce, wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from joinwave.errors import ConfigurationError
from joinwave.functions.columns import estimate_row_bytes
from joinwave.settings import BROADCAST_BYTES, SMALL_TABLE_BYTES
from joinwave.sources.files import HadoopPath, OwnedFolder

# Dictionary encoding can compress repeated keys by an unbounded factor. Disabling it and capping
# records per file keeps on-disk size a reasonable basis for planning input splits.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "maxRecordsPerFile": "500000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# A table is tiny if it is below the broadcast threshold divided by this ratio (2 MiB by default).
_BROADCAST_TO_TINY_RATIO = 32

# Above SMALL_TABLE_BYTES, broadcast a table only if that avoids a shuffle at least this many times its size.
MIN_SAVING_FACTOR = 32

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Writer = Callable[[DataFrame], DataFrame]

Arguments = ParamSpec("Arguments")
Job = Callable[Concatenate[SparkSession, Arguments], DataFrame]

_scope: ContextVar[_ScratchScope | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and uncompressed size, which are upper bounds for any subset."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def is_light(self) -> bool:
        """Whether the table is small enough to rebroadcast through the driver for every query that joins it."""
        return self.is_small and self.size <= SMALL_TABLE_BYTES.of(
            self.rows.sparkSession
        )

    def repays_broadcast(self, partner_size: float) -> bool:
        """Return whether a broadcast is cheaper than a shuffle join with a table of ``partner_size`` bytes."""
        return self.is_light or (
            self.is_small and self.size * MIN_SAVING_FACTOR <= partner_size
        )

    def for_join(self, partner_size: float = math.inf) -> DataFrame:
        """Return the DataFrame, hinted for broadcast only if small enough, outright and relative to the other side."""
        if not self.is_small:
            return self.rows
        return (
            F.broadcast(self.rows)
            if self.repays_broadcast(partner_size)
            else self.rows.hint("shuffle_hash")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> MaterializedTable:
        """Apply a filter or projection, keeping the row count and size as upper bounds."""
        return MaterializedTable(func(self.rows), self.count, self.size)

    @classmethod
    def union(cls, tables: Sequence[MaterializedTable]) -> MaterializedTable:
        df = reduce(DataFrame.unionByName, [table.rows for table in tables])
        return cls(
            df,
            sum(table.count for table in tables),
            sum(table.size for table in tables),
        )


def get_shared_folder(spark: SparkSession) -> HadoopPath:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session can do without it. It gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="joinwave-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        path = sc.getCheckpointDir()
    return HadoopPath(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Writer]:
    """Delete the intermediate results created inside the block on exit.

    DataFrames built in the block may depend on them, so write or collect results before exiting.
    Yields a writer that saves results to the enclosing scope, where they outlive the block.
    """
    outer_scope = _get_current_scope(spark)
    scope_dir = OwnedFolder(outer_scope.location, "scope")
    token = _scope.set(_ScratchScope(scope_dir))
    try:
        yield outer_scope.write
    finally:
        _scope.reset(token)
        scope_dir.remove()


def releases_scratch(job: Job[Arguments]) -> Job[Arguments]:
    """Decorate a job to delete its scratch tables on exit, except those read by the returned DataFrame."""

    @wraps(job)
    def wrapper(
        spark: SparkSession, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> DataFrame:
        scope = _ScratchScope(_get_current_scope(spark).location)
        referenced_tables = set()
        token = _scope.set(scope)
        try:
            result_df = job(spark, *args, **kwargs)
            if scope.tables:
                referenced_tables = {
                    file.split("/")[-2] for file in result_df.inputFiles()
                }
            return result_df
        finally:
            _scope.reset(token)
            for table in scope.tables:
                if table.name not in referenced_tables:
                    table.remove()

    return wrapper


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique directory path in the current scope, or under the checkpoint directory if no scope is active."""
    return OwnedFolder(_get_current_scope(spark).location, prefix)


def write_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage so they are computed only once, and return a scan of the written table."""
    return _get_current_scope(rows.sparkSession).write(rows)


def materialize(rows: DataFrame, write: Writer = write_scratch) -> MaterializedTable:
    """Write ``rows`` and measure the row count and size in the same pass."""
    observation = Observation()
    metric_exprs = F.expr("count(*) AS count"), F.sum(
        estimate_row_bytes(rows.schema)
    ).alias("size")
    written_df = write(rows.observe(observation, *metric_exprs))
    row_count = observation.get["count"]
    size_bytes = observation.get["size"] or 0
    return MaterializedTable(
        coalesce_if_tiny(written_df, size_bytes), row_count, size_bytes
    )


def coalesce_if_tiny(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Coalesce ``rows`` to one partition if they are small enough that AQE would use a single task anyway.

    Spark can then aggregate or join such tables without a shuffle, which saves a job each time.
    """
    return (
        rows.coalesce(1)
        if size_bytes * _BROADCAST_TO_TINY_RATIO < BROADCAST_BYTES.of(rows.sparkSession)
        else rows
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the on-disk size of the source tables from plan statistics. Unknown sizes default to a huge value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def as_dataframe(table: MaterializedTable | DataFrame) -> DataFrame:
    return table.rows if isinstance(table, MaterializedTable) else table


class _ScratchScope:
    """Tracks the tables written to a scratch directory."""

    def __init__(self, location: HadoopPath) -> None:
        self.location = location
        self.tables: list[OwnedFolder] = []

    def write(self, rows: DataFrame) -> DataFrame:
        table_dir = OwnedFolder(self.location, "table")
        self.tables.append(table_dir)
        rows.write.options(**_WRITE_OPTIONS).parquet(table_dir.path)
        return rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)


def _get_current_scope(spark: SparkSession) -> _ScratchScope:
    return _scope.get() or _ScratchScope(
        get_shared_folder(spark) / "joinwave-scratch" / spark.sparkContext.applicationId
    )
