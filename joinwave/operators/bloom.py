"""A table-backed Bloom filter for value sets that are too large to broadcast directly."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from joinwave.functions.columns import all_not_null, quote_identifier
from joinwave.settings import BROADCAST_BYTES
from joinwave.sources.scratch import MaterializedTable, write_scratch

# Each table row is a page of 64-bit words. All bits for a value are set within a single word.
_WORDS_PER_PAGE = 16
_PAGE_BITS = 64 * _WORDS_PER_PAGE
_PAGE_BYTES = 8 * _WORDS_PER_PAGE + 64

# The false positive rate is about 0.2% at 21 bits per value, 2% at 10 bits, and 16% at 4 bits.
_BITS_PER_VALUE = 21
_BROADCAST_BITS_PER_VALUE = 10
_MIN_BITS_PER_VALUE = 4
_MAX_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set membership test that allows false positives but no false negatives."""

    pages: MaterializedTable
    probes: int
    schema: StructType

    @classmethod
    def for_broadcast(cls, values: MaterializedTable) -> BloomFilter | None:
        """Return a compact prefilter for an exact join, or None if the broadcast limit allows too few bits per value."""
        max_pages = BROADCAST_BYTES.of(values.rows.sparkSession) // _PAGE_BYTES
        can_broadcast = max_pages * _PAGE_BITS >= _MIN_BITS_PER_VALUE * max(
            1, values.count
        )
        target_pages = math.ceil(
            max(1, values.count) * _BROADCAST_BITS_PER_VALUE / _PAGE_BITS
        )
        return cls.of(values, min(target_pages, max_pages)) if can_broadcast else None

    @classmethod
    def of(cls, values: MaterializedTable, max_pages: float = math.inf) -> BloomFilter:
        """Build a filter sized for the number of values, capped at ``max_pages``."""
        count = max(1, values.count)
        page_count = min(math.ceil(count * _BITS_PER_VALUE / _PAGE_BITS), max_pages)
        probes = max(1, min(page_count * _PAGE_BITS // count // 2, _MAX_PROBES))
        page_sql, word_sql, mask_sql = _probe_positions_sql(page_count, probes)
        hashed_df = _with_hash(values.rows, values.rows.columns, values.rows.schema)
        grouped_by_word = hashed_df.groupBy(
            F.expr(f"{page_sql} AS _page"), F.expr(f"{word_sql} AS word")
        )
        page_words_sql = ", ".join(
            f"bit_or(if(word = {index}, bits, 0L))" for index in range(_WORDS_PER_PAGE)
        )
        grouped_by_page = grouped_by_word.agg(
            F.expr(f"bit_or({mask_sql}) AS bits")
        ).groupBy("_page")
        pages_df = write_scratch(
            grouped_by_page.agg(F.expr(f"array({page_words_sql}) AS _words"))
        )
        return cls(
            MaterializedTable(pages_df, page_count, page_count * _PAGE_BYTES),
            probes,
            values.rows.schema,
        )

    def locate(self, df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Column]:
        """Return ``df`` with ``_hash`` and ``_own_page``, and the predicate to apply after joining on ``_page``."""
        page_sql, word_sql, mask_sql = _probe_positions_sql(
            self.pages.count, self.probes
        )
        probe_df = _with_hash(df, columns, self.schema).withColumn(
            "_own_page", F.expr(page_sql)
        )
        return probe_df, F.expr(
            f"(~_words[{word_sql}] & {mask_sql}) = 0"
        ) & all_not_null(columns)

    def mark(
        self, df: DataFrame, columns: Sequence[str], flag_column: str
    ) -> DataFrame:
        """Add a boolean ``flag_column`` that is true for rows whose ``columns`` may be in the set."""
        probe_df, might_contain = self.locate(df, columns)
        joined_df = probe_df.join(
            self.pages.for_join(), F.expr("_page = _own_page") & might_contain, "left"
        )
        return joined_df.withColumn(flag_column, all_not_null(["_page"])).drop(
            "_hash", "_own_page", "_page", "_words"
        )

    def candidates(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows whose ``columns`` may be in the set."""
        filtered_df = self.mark(df, columns, "_passes").filter("_passes")
        # Derive a column from the predicate so that Spark cannot push a later semi-join on that column,
        # along with its shuffle, below the filter.
        return filtered_df.withColumn(
            columns[0], F.expr(f"if(_passes, {quote_identifier(columns[0])}, NULL)")
        ).drop("_passes")


def _with_hash(df: DataFrame, columns: Sequence[str], schema: StructType) -> DataFrame:
    casts = [
        f"try_cast({quote_identifier(name)} AS {field.dataType.simpleString()})"
        for name, field in zip(columns, schema)
    ]
    return df.selectExpr("*", f"xxhash64({', '.join(casts)}) AS _hash")


def _probe_positions_sql(page_count: int, probes: int) -> tuple[str, str, str]:
    """Return SQL expressions that map ``_hash`` to a page index, a word index in that page, and a bitmask."""
    bits = [
        f"shiftleft(1L, int(shiftright(xxhash64(_hash), {10 + 6 * probe}) & 63))"
        for probe in range(probes)
    ]
    return (
        f"pmod(_hash, {page_count})",
        f"int(pmod(xxhash64(_hash), {_WORDS_PER_PAGE}))",
        f"({' | '.join(bits)})",
    )
