"""Tests for streaming change logs across multiple micro-batches, including restarts and replays."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from joinwave import FolderTables, Link, ModuleCatalog, ModuleSpec, Workflow, evaluate
from joinwave.streaming.changes import (
    build_change_volume_writer,
    build_seed_keys_writer,
)
from joinwave.streaming.propagation import (
    build_affected_keys_writer,
    build_delta_join_writer,
    build_view_refresh_writer,
)
from joinwave.streaming.sinks import run_available_now
from tests.helpers import to_multiset

SINCE = datetime(2023, 7, 1)
EARLY = datetime(2023, 6, 1)
FIRST = SINCE
SECOND = datetime(2023, 7, 2)


class OrderStreamFixture:
    """Customer, order and order change log tables that tests can append Parquet files to."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self.add("customers", customer=["ann", "bob", "cy"])
        self.add("orders", order=[1, 2, 3], buyer=["ann", "ann", "bob"])
        self.log((3, EARLY))

    def add(self, table_name, **columns):
        folder = self._folder / f"{table_name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            pa.table(columns), folder / f"{len(list(folder.iterdir()))}.parquet"
        )

    def log(self, *rows):
        keys, timestamps = zip(*rows)
        self.add(
            "order_log",
            order=pa.array(keys, pa.int64()),
            update_ts=pa.array(timestamps, pa.timestamp("us")),
        )

    def streams(self):
        return self._catalog().log_streams(["orders"], maxFilesPerTrigger="1")

    def sales(self):
        return Link(
            "sales",
            *self._catalog().modules(["orders", "customers"]),
            [("buyer", "customer")],
            "full",
        )

    def _catalog(self):
        specs = {
            "orders": ModuleSpec("order", "order_log"),
            "customers": ModuleSpec("customer", "customer_log"),
        }
        return ModuleCatalog(FolderTables(self._spark, str(self._folder)), specs)


@pytest.fixture
def shop(spark, tmp_path):
    return OrderStreamFixture(spark, tmp_path)


@pytest.fixture
def forget_last_batch(tmp_path):
    """Return a function that deletes the last checkpoint commit, simulating a crash just before the batch committed."""

    def delete_last_commit():
        commits_dir = tmp_path / "store" / "checkpoint" / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)

    return delete_last_commit


def test_each_seed_key_is_emitted_exactly_once(shop, store, forget_last_batch):
    run_available_now(build_seed_keys_writer(shop.streams(), SINCE, store))
    assert store.read("seed_keys").collect() == []

    shop.log((1, SECOND), (1, SECOND), (None, SECOND), (3, None))
    run_available_now(build_seed_keys_writer(shop.streams(), SINCE, store))
    forget_last_batch()
    shop.log((1, FIRST), (2, FIRST))
    run_available_now(build_seed_keys_writer(shop.streams(), SINCE, store))
    assert to_multiset(store.read("seed_keys")) == to_multiset(
        [("orders", "1"), ("orders", "2")]
    )


def test_late_rows_are_counted_by_event_date(shop, store, forget_last_batch):
    shop.log((1, SECOND), (1, SECOND), (None, SECOND), (3, None))
    run_available_now(build_change_volume_writer(shop.streams(), store))
    forget_last_batch()
    shop.log((1, SECOND), (3, EARLY), (2, EARLY))
    run_available_now(build_change_volume_writer(shop.streams(), store))
    assert to_multiset(store.read("change_volume").drop("module")) == to_multiset(
        [(date(2023, 6, 1), 3, 2), (date(2023, 7, 2), 3, 1)]
    )


def test_each_log_row_is_joined_exactly_once(shop, store, forget_last_batch):
    def run_stream():
        run_available_now(
            build_delta_join_writer(
                *shop.streams(), SINCE, shop.sales, ["customer"], store
            )
        )

    shop.log((1, SECOND), (1, SECOND), (None, SECOND))
    run_stream()
    forget_last_batch()
    shop.log((9, FIRST))
    run_stream()
    assert to_multiset(store.read("joined_changes")) == to_multiset(
        [(1, SECOND, "ann"), (1, SECOND, "ann"), (9, FIRST, None)]
    )


def test_affected_keys_accumulate_without_duplicates(shop, store, forget_last_batch):
    def run_stream():
        run_available_now(
            build_affected_keys_writer(
                shop.streams(), SINCE, lambda: Workflow(shop.sales()), store
            )
        )
        return sorted(row.pk for row in store.read("affected_keys").collect())

    shop.log((1, SECOND))
    assert run_stream() == ["1", "2", "ann"]
    forget_last_batch()
    shop.log((2, FIRST), (3, FIRST))
    assert run_stream() == ["1", "2", "3", "ann", "bob"]


def test_view_refresh_reflects_module_changes_between_batches(
    shop, store, forget_last_batch
):
    def refresh_and_verify():
        run_available_now(
            build_view_refresh_writer(
                shop.streams(), SINCE, lambda: [shop.sales()], store
            )
        )
        assert to_multiset(store.read("sales")) == to_multiset(evaluate(shop.sales()))

    store.publish({"sales": evaluate(shop.sales())})
    shop.add("orders", order=[4], buyer=["cy"])
    shop.log((4, SECOND))
    refresh_and_verify()
    forget_last_batch()
    shop.add("orders", order=[5], buyer=["nobody"])
    shop.log((5, FIRST))
    refresh_and_verify()
    assert store.version_numbers() == [1, 2, 3]
