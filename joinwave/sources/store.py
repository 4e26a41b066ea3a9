"""Versioned result tables with atomic commits.

Plain Parquet cannot be overwritten while it is read, and a failed overwrite loses the old rows.
So Spark writes each result to a new directory, and a small JSON manifest, written last, lists the
directories that make up the current version::

    <root>/data/<table>-<random>/   immutable data files
    <root>/versions/0000000007.json manifest: tables, their directories, and the job's saved state

A run that fails before writing its manifest has no visible effect. Use one writer per store at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from joinwave.concurrency import run_concurrently
from joinwave.errors import ConcurrentWriteError, MissingTableError, SchemaError
from joinwave.functions.columns import col, quote_identifier
from joinwave.functions.fingerprints import serialize_fields
from joinwave.operators.bloom import BloomFilter
from joinwave.sources.files import HadoopPath
from joinwave.sources.scratch import MaterializedTable, materialize

_VERSION_FILE = re.compile(r"(\d+)\.json")
_PARTITION = "partition_hex"

_TOMBSTONE_SCHEMA = "_identity struct<first: bigint, second: bigint>, _dropped_in long"

# Columns that identify a row's physical position: file name hash and row index.
_ROW_POSITION_COLUMNS = ("_file_digest", "_row_in_file")

# A deletion mask has one bit per row in a page of a data file, set if that row is deleted.
_MASK_SCHEMA = "_masked_file long, _masked_page long, _mask array<long>"
_MASK_WORDS = 16
_PAGE_INDEX_EXPR = f"_row_in_file div {64 * _MASK_WORDS}"
_WORD_INDEX_EXPR = f"int(_row_in_file div 64 % {_MASK_WORDS})"
_BIT_MASK_EXPR = "shiftleft(1L, int(_row_in_file % 64))"
_IS_MASKED_EXPR = f"""_masked_file = _file_digest AND _masked_page = {_PAGE_INDEX_EXPR}
    AND (_mask[{_WORD_INDEX_EXPR}] & {_BIT_MASK_EXPR}) != 0"""

# Once a table has this many patches, the next one triggers a full rewrite.
_MOST_PATCHES = 16


class Version:
    """A snapshot of a store's tables and saved state, isolated from later writes."""

    def __init__(
        self, spark: SparkSession, root: HadoopPath, number: int, content: dict
    ) -> None:
        self._spark = spark
        self._root = root
        self._tables: dict[str, dict] = content.get("tables", {})
        self.number = number
        self.state: dict[str, Any] = content.get("state", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def paths(
        self, name: str, partitions: Iterable[str | None] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        if name not in self:
            raise MissingTableError(f"table {name!r} not found in {self._root.path}")
        selected_partitions = None if partitions is None else set(partitions)
        return [
            (self._root / "data" / folder).path
            for folder, partition in self._tables[name]["folders"].items()
            if selected_partitions is None or partition in selected_partitions
        ]

    def read(
        self, name: str, partitions: Iterable[str | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions; no other files are opened."""
        paths = self.paths(name, partitions)
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not (patches := self._tables[name].get("patches")):
            return self._spark.read.schema(schema).parquet(*paths)
        rows = self._with_dropped_rows(name, paths)
        return self._without_dropped_rows(rows, patches).drop(*_ROW_POSITION_COLUMNS)

    def read_with_places(self, name: str) -> DataFrame:
        """Read a table with the file and row index columns that ``PendingVersion.patch`` uses for position deletes.

        Files are identified by name, so do not use this on tables written by ``replace_partitions``,
        whose file names are not unique.
        """
        rows = self._with_dropped_rows(name, self.paths(name))
        return self._without_dropped_rows(rows, self._tables[name].get("patches", {}))

    def register_views(self, prefix: str = "") -> None:
        """Register each table as the temporary view ``<prefix><name>``."""
        for name in self.names:
            self.read(name).createOrReplaceTempView(quote_identifier(prefix + name))

    def _without_dropped_rows(self, rows: DataFrame, patches: dict) -> DataFrame:
        """Filter out rows deleted by masks or tombstones, keeping the row position columns."""
        if "masks" in patches:
            masks = MaterializedTable(
                self._read_folders(patches["masks"], _MASK_SCHEMA),
                *patches["masks_measured"],
            )
            rows = rows.join(masks.for_join(), F.expr(_IS_MASKED_EXPR), "left_anti")
        if patches.get("dropped"):
            tombstones = MaterializedTable(
                self._read_folders(patches["dropped"], _TOMBSTONE_SCHEMA),
                *patches["measured"],
            )
            rows = rows.join(
                tombstones.for_join(),
                _is_dropped(_identity(rows, patches["identity"])),
                "left_anti",
            )
        return rows.drop("_added_in")

    def _with_dropped_rows(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read all stored rows, including deleted ones, with their position and the version that added them."""
        schema = StructType.fromJson(self._tables[name]["schema"]).add(
            "_added_in", "long"
        )
        rows = self._spark.read.schema(schema).parquet(*paths)
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumns(
            {
                "_file_digest": F.xxhash64(metadata["file_name"]),
                "_row_in_file": metadata["row_index"],
            }
        )

    def _read_folders(self, folders: Sequence[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *[(self._root / "data" / folder).path for folder in folders]
        )


class PendingVersion(Version):
    """A version being written. Its changes are invisible to readers until it is committed."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back."""
        return self._add_folder(name, rows, {})

    def append(
        self, name: str, rows: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to the table, optionally as a named partition, and return them as read back."""
        return self._add_folder(name, rows, self._folders(name), partition)

    def replace_partition(
        self, name: str, rows: DataFrame, partition: str
    ) -> DataFrame:
        """Overwrite one named partition with ``rows`` and return them as read back."""
        other_folders = {
            folder: value
            for folder, value in self._folders(name).items()
            if value != partition
        }
        return self._add_folder(name, rows, other_folders, partition)

    def patch(
        self,
        name: str,
        kept: DataFrame,
        deleted: DataFrame,
        inserted: DataFrame,
        key_columns: Sequence[str],
    ) -> tuple[int, int]:
        """Update the table to its ``kept`` plus ``inserted`` rows, and return the deleted and inserted counts.

        No kept row may match a ``deleted`` row on ``key_columns``. Patches are merge-on-read: only the
        inserted rows and a tombstone (a 128-bit hash) per deleted key are written, and readers filter out the
        deleted rows. Every read broadcasts the tombstones, so once that gets expensive they are compacted into
        deletion masks with one bit per stored row. The kept rows are rewritten only after many patches, if the
        columns change, or if the masks grow too large to broadcast, so reading the table never needs a shuffle.

        Compacting tombstones into masks requires a table scan. Deleted rows that come from ``read_with_places``
        are masked directly, without tombstones or that scan.
        """
        schema = self.read(name).schema
        table_metadata = self._tables[name]
        kept = kept.drop(*_ROW_POSITION_COLUMNS)
        previous = table_metadata.get(
            "patches",
            {"identity": list(key_columns), "dropped": [], "measured": [0, 0]},
        )
        patches = dict(previous)
        has_positions = set(_ROW_POSITION_COLUMNS) <= set(deleted.columns)
        if has_positions:
            markers, deleted_count = self._add_masks(name, patches, deleted)
            patches["masked"] = previous.get("masked", 0) + 1
        else:
            markers, deleted_count = self._add_digests(
                name, patches, deleted, key_columns
            )
        version_col = F.lit(self.number).cast("long")
        written = materialize(
            inserted.withColumn("_added_in", version_col),
            partial(self._add_folder, name, kept={}),
        )

        is_compatible = (
            previous["identity"] == list(key_columns)
            and written.rows.dtypes[:-1] == kept.dtypes
        )
        can_patch = (
            is_compatible
            and previous.get("masked", 0) + len(previous["dropped"]) < _MOST_PATCHES
        )
        if can_patch:
            self._record(name, schema, table_metadata["folders"] | self._folders(name))
            self._tables[name]["patches"] = patches
            can_patch = (
                markers.is_small
                if has_positions
                else (markers.is_light or self._mask_dropped_rows(name).is_small)
            )
        if not can_patch:
            self.replace(
                name,
                kept.unionByName(
                    written.rows.drop("_added_in"), allowMissingColumns=True
                ),
            )
        return deleted_count, written.count

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        emptied: Iterable[str | None] = (),
    ) -> None:
        """Overwrite only the partitions present in ``rows``, partitioning by ``column``.

        A partition is named by its value cast to string. Partitions in ``emptied`` are cleared even
        if ``rows`` has no data for them.
        """
        folder = self._new_folder(name)
        target = self._root / "data" / folder
        # Hex-encode the value, since partition directory names cannot distinguish null from an empty string.
        encoded_value = F.concat(F.lit("x"), F.hex(col(column).cast("string")))
        partitioned_df = rows.withColumn(_PARTITION, encoded_value).hint(
            "rebalance", _PARTITION
        )
        partitioned_df.write.partitionBy(_PARTITION).parquet(target.path)

        new_folders = {
            f"{folder}/{child}": _decode_partition_value(child)
            for child in target.children()
            if child.startswith(f"{_PARTITION}=")
        }
        replaced = {*emptied, *new_folders.values()}
        retained_folders = {
            path: value
            for path, value in self._folders(name).items()
            if value not in replaced
        }
        self._record(name, rows.schema, retained_folders | new_folders)

    def clear(self, name: str, schema: StructType) -> None:
        """Create or replace the table as an empty table with the given schema."""
        self._record(name, schema, {})

    def commit(self) -> None:
        manifest_json = json.dumps(
            {"tables": self._tables, "state": self.state}, indent=1
        )
        try:
            (self._root / "versions" / f"{self.number:010d}.json").create_text(
                manifest_json
            )
        except FileExistsError as error:
            message = f"version {self.number} of {self._root.path} already exists"
            raise ConcurrentWriteError(message) from error

    def _add_digests(
        self, name: str, patches: dict, deleted: DataFrame, key_columns: Sequence[str]
    ) -> tuple[MaterializedTable, int]:
        """Add tombstones for ``deleted`` to ``patches``. Return total tombstone stats and the deleted row count."""
        folder = self._new_folder(name)
        version_col = F.lit(self.number).cast("long")
        tombstones = deleted.groupBy(
            _identity(deleted, key_columns).alias("_identity")
        ).count()
        written, deleted_count = self._write_groups(
            folder, tombstones.withColumn("_dropped_in", version_col)
        )
        previous_count, previous_size = patches["measured"]
        total = MaterializedTable(
            written.rows, previous_count + written.count, previous_size + written.size
        )
        patches.update(
            dropped=[*patches["dropped"], folder], measured=[total.count, total.size]
        )
        return total, deleted_count

    def _add_masks(
        self, name: str, patches: dict, positions: DataFrame
    ) -> tuple[MaterializedTable, int]:
        """Merge ``positions`` into the deletion masks of ``patches``. Return all masks and the position count."""
        folder = self._new_folder(name)
        words_sql = ", ".join(
            f"if({_WORD_INDEX_EXPR} = {word}, {_BIT_MASK_EXPR}, 0L)"
            for word in range(_MASK_WORDS)
        )
        bitmaps = positions.selectExpr(
            "_file_digest AS _masked_file",
            f"{_PAGE_INDEX_EXPR} AS _masked_page",
            f"array({words_sql}) AS _mask",
            "1 AS count",
        )
        if "masks" in patches:
            bitmaps = bitmaps.unionByName(
                self._read_folders(patches["masks"], _MASK_SCHEMA),
                allowMissingColumns=True,
            )
        bit_or_sql = ", ".join(f"bit_or(_mask[{word}])" for word in range(_MASK_WORDS))
        aggs = F.expr(f"array({bit_or_sql}) AS _mask"), F.sum("count").alias("count")
        masks, deleted_count = self._write_groups(
            folder, bitmaps.groupBy("_masked_file", "_masked_page").agg(*aggs)
        )
        patches.update(masks=[folder], masks_measured=[masks.count, masks.size])
        return masks, deleted_count

    def _mask_dropped_rows(self, name: str) -> MaterializedTable:
        """Compact tombstones into deletion masks and return the masks. Only key hashes and positions are shuffled."""
        patches = self._tables[name]["patches"]
        rows = self._with_dropped_rows(name, self.paths(name))
        key_hash = _identity(rows, patches["identity"]).alias("_own")
        tombstones = MaterializedTable(
            self._read_folders(patches["dropped"], _TOMBSTONE_SCHEMA),
            *patches["measured"],
        )
        positions = rows.select(key_hash, "_added_in", "_file_digest", "_row_in_file")
        if bloom := BloomFilter.for_broadcast(
            tombstones.transform(lambda df: df.select("_identity"))
        ):
            positions = bloom.candidates(positions, ["_own"])
        positions = positions.join(
            tombstones.rows.hint("merge"), _is_dropped(F.col("_own")), "left_semi"
        )
        masks, _ = self._add_masks(name, patches, positions)
        patches["masked"] = patches.get("masked", 0) + len(patches["dropped"])
        patches.update(dropped=[], measured=[0, 0])
        return masks

    def _write_groups(
        self, folder: str, groups: DataFrame
    ) -> tuple[MaterializedTable, int]:
        """Write ``groups`` without the ``count`` column. Return the written table and the sum of that column."""
        observation = Observation()
        groups = groups.observe(observation, F.sum("count").alias("rows")).drop("count")
        written = materialize(groups, partial(self._write, folder))
        return written, observation.get["rows"] or 0

    def _add_folder(
        self, name: str, rows: DataFrame, kept: dict, partition: str | None = None
    ) -> DataFrame:
        folder = self._new_folder(name)
        written = self._write(folder, rows)
        self._record(name, rows.schema, kept | {folder: partition})
        return written

    def _write(self, folder: str, rows: DataFrame) -> DataFrame:
        path = (self._root / "data" / folder).path
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def _folders(self, name: str) -> dict[str, str | None]:
        """Return the existing directories to carry over in a partial update. Patched tables are rejected."""
        if "patches" in self._tables.get(name, {}):
            raise SchemaError(
                f"{name} has patches, so it can only be patched again or replaced"
            )
        return self._tables[name]["folders"] if name in self else {}

    def _record(
        self, name: str, schema: StructType, folders: dict[str, str | None]
    ) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "folders": folders}

    @staticmethod
    def _new_folder(name: str) -> str:
        sanitized_name = re.sub(r"[^A-Za-z0-9]+", "_", name).strip("_")
        return f"{sanitized_name}-{uuid.uuid4().hex}"


class ResultStore:
    """A directory of named, versioned result tables that persist across sessions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)

    def version_numbers(self) -> list[int]:
        matches = map(_VERSION_FILE.fullmatch, (self.root / "versions").children())
        return [int(match[1]) for match in matches if match]

    def version(self, number: int) -> Version:
        return Version(self.spark, self.root, number, self._content(number))

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 for a new store."""
        return self.version(max(self.version_numbers(), default=0))

    def read(self, name: str) -> DataFrame:
        return self.latest().read(name)

    @contextmanager
    def next_version(self) -> Iterator[PendingVersion]:
        """Yield a pending version based on the latest one, and commit it if the block succeeds."""
        latest_number = max(self.version_numbers(), default=0)
        pending = PendingVersion(
            self.spark, self.root, latest_number + 1, self._content(latest_number)
        )
        yield pending
        pending.commit()

    def publish(self, tables: Mapping[str, DataFrame], **state: Any) -> Version:
        """Replace the given tables and state entries in a single commit."""
        with self.next_version() as pending:
            run_concurrently(
                self.spark, lambda name: pending.replace(name, tables[name]), tables
            )
            pending.state.update(state)
        return pending

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist, so that it can be read before the first write."""
        if name not in self.latest():
            with self.next_version() as pending:
                pending.clear(name, schema)

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """List data directories not referenced by the retained versions, for a retention job to remove.

        Uncommitted directories are listed too, so call this only while no writer is running.
        """
        if keep_versions < 1:
            raise ValueError("keep_versions must be at least 1")
        referenced = {
            folder.partition("/")[0]
            for number in self.version_numbers()[-keep_versions:]
            for table_metadata in self._content(number)["tables"].values()
            for folder in _list_table_folders(table_metadata)
        }
        data_dir = self.root / "data"
        return [
            (data_dir / folder).path
            for folder in data_dir.children()
            if folder not in referenced
        ]

    def _content(self, number: int) -> dict:
        if number == 0:
            return {}
        return json.loads((self.root / "versions" / f"{number:010d}.json").read_text())


def _list_table_folders(table_metadata: dict) -> list[str]:
    patches = table_metadata.get("patches", {})
    return [
        *table_metadata["folders"],
        *patches.get("dropped", []),
        *patches.get("masks", []),
    ]


def _is_dropped(key_hash: Column) -> Column:
    return (key_hash == F.col("_identity")) & F.expr(
        "coalesce(_added_in, 0) < _dropped_in"
    )


def _identity(rows: DataFrame, key_columns: Sequence[str]) -> Column:
    serialized = serialize_fields(rows.schema[name] for name in key_columns)
    return F.struct(
        F.xxhash64(serialized).alias("first"),
        F.xxhash64(F.lit(1), serialized).alias("second"),
    )


def _decode_partition_value(folder_name: str) -> str | None:
    encoded_value = folder_name.partition("=")[2]
    return (
        bytes.fromhex(encoded_value[1:]).decode()
        if encoded_value.startswith("x")
        else None
    )
