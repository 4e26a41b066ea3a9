"""Substring deduplication using a suffix array built by distributed prefix doubling.

Suffixes that start at anchors (see ``anchors``) are ranked by their first phrase. Each round pairs a
suffix's rank with the rank of a later suffix at an increasing offset, then sorts and reranks the pairs.
This doubles the prefix length that a rank represents (Manber and Myers, 1993). A suffix is excluded from
later rounds once its rank is unique or covers its whole core (Dementiev et al., 2008). The context around
the remaining cores then determines the exact boundaries of each repeat (see ``fringes``).

The initial ranks come from sorting 128-bit digests of the phrases; all later comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.llm.anchors import (
    NUM_DOUBLINGS,
    GRAM_BYTES,
    MIN_WINDOW_BYTES,
    find_anchors,
)
from joinwave.llm.batches import MIB, iter_slices
from joinwave.llm.fringes import (
    CONTEXT_SCHEMA,
    flag_redundant_occurrences,
    find_repeated_starts,
    prune_periodic_runs,
)
from joinwave.llm.ranking import rank_duplicate_keys
from joinwave.llm.rows import (
    join_results,
    document_node_key,
    text_bytes,
    with_derived_columns,
)
from joinwave.operators.joins import semi_join
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch

# Each suffix row holds the document's node key, the first phrase's digest, the anchor index, the core length
# in phrases, and for each round the offset, in anchors, of the suffix it is paired with.
_STEP_COLUMNS = [f"step_{doubling}" for doubling in range(NUM_DOUBLINGS)]
_PHRASE_COLUMNS = ["id", "digest", "high", "low", "position", "phrases", *_STEP_COLUMNS]
_PHRASE_SCHEMA = ", ".join(
    f"{name} {'long' if idx < 4 else 'int'}" for idx, name in enumerate(_PHRASE_COLUMNS)
)

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, group_rows: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. A match never crosses a document boundary, but its occurrences may be
    in the same document and may overlap. All occurrences in the original input are removed. Adds ``removed``,
    the maximal removed spans as byte offsets ``start`` and exclusive ``end``, and ``kept``, the remaining
    bytes, which may not be valid UTF-8.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as
    repeats regardless of their ids. ``group_rows`` limits the rows compared per task and does not affect the result.
    """
    if length < MIN_WINDOW_BYTES:
        raise ValueError(f"length must be at least {MIN_WINDOW_BYTES}")
    texts = docs.select(
        document_node_key().alias("node"), text_bytes().alias("text")
    ).filter(F.length("text") >= length)

    with scratch_scope(docs.sparkSession) as write_result:
        with scratch_scope(docs.sparkSession) as write_contexts:
            contexts = write_contexts(
                _extract_contexts(texts, _find_repeated_cores(texts, length), length)
            )
        starts = find_repeated_starts(contexts, group_rows)
        spans = materialize(
            starts.groupBy("node").agg(_merge_repeated_spans(length).alias("runs")),
            write_result,
        )

    no_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")
    annotated = join_results(
        docs,
        document_node_key(),
        spans,
        lambda result: {"removed": F.coalesce(result.runs, no_spans)},
    )
    affected_text = F.when(F.size("removed") > 0, text_bytes())
    deduped_text = F.arrow_udf(_remove_spans, "binary")(affected_text, "removed")
    return with_derived_columns(
        annotated,
        deduped_text,
        lambda deduped: {"kept": F.coalesce(deduped, text_bytes())},
    )


def _find_repeated_cores(texts: DataFrame, length: int) -> DataFrame:
    """Return ``node``, ``position`` and ``core`` for anchors with a repeated core. Equal cores share a ``core`` id."""

    def rerank(df: DataFrame, key_cols: list[str]) -> DataFrame:
        with scratch_scope(texts.sparkSession) as write_result:
            return rank_duplicate_keys(write_scratch(df), key_cols, write_result)

    ranked = [
        rerank(
            texts.mapInArrow(partial(_extract_phrases, length=length), _PHRASE_SCHEMA),
            ["high", "low"],
        )
    ]
    for doubling, step_col in enumerate(_STEP_COLUMNS):
        # Each rank now represents this many phrases, or the whole core if that is shorter.
        prefix_len = 1 << doubling
        partners = (
            ranked[-1]
            .filter(f"phrases >= {prefix_len}")
            .groupBy("id", "digest", F.expr("position AS partner"))
        )
        active = (
            ranked[-1]
            .filter(f"phrases > {prefix_len}")
            .withColumn("partner", F.expr(f"position + {step_col}"))
        )
        # A suffix whose partner was discarded is also unique, so the inner join drops it.
        joined = active.join(
            partners.agg(F.expr("min(rank) AS second")), ["id", "digest", "partner"]
        )
        pairs = joined.withColumn(
            "offset", F.expr(f"least({prefix_len}, phrases - {prefix_len})")
        ).drop("partner", step_col)
        ranked.append(
            rerank(
                pairs.withColumnRenamed("rank", "first"), ["first", "second", "offset"]
            )
        )

    finished = [
        df.filter(f"phrases <= {1 << doubling}").selectExpr(
            "struct(id, digest) AS node",
            "position",
            f"rank * {len(ranked)} + {doubling} AS core",
        )
        for doubling, df in enumerate(ranked)
    ]
    return reduce(DataFrame.union, finished)


def _extract_contexts(texts: DataFrame, cores: DataFrame, length: int) -> DataFrame:
    """Extract the bytes around each repeated core. Only documents that contain one are sent to Python or shuffled."""
    cores_agg = F.expr("sort_array(collect_set(array(position, core))) AS cores")
    cores_by_doc = write_scratch(cores.groupBy("node").agg(cores_agg))
    joined = semi_join(texts, ["node"], cores_by_doc.select("node")).join(
        cores_by_doc, "node"
    )
    return joined.mapInArrow(partial(_slice_contexts, length=length), CONTEXT_SCHEMA)


def _merge_repeated_spans(length: int) -> Column:
    """Build an aggregate expression that merges a document's repeated windows into maximal spans."""

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def merge_ranges(ranges: pa.Array) -> pa.Array:
        first, last = ranges.flatten().flatten().to_numpy().reshape(-1, 2).T
        doc_idx = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
        # Shift each document into its own offset range. A new span begins where a start exceeds all earlier ends.
        max_end = np.maximum.accumulate((doc_idx << 32) + last + length)
        start_idx = np.flatnonzero(
            (doc_idx << 32) + first > np.append(-1, max_end[:-1])
        )
        spans = pa.StructArray.from_arrays(
            [first[start_idx], np.maximum.reduceat(last, start_idx) + length],
            type=_SPAN_TYPE,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx[start_idx], np.arange(len(ranges) + 1)), spans
        )

    return merge_ranges(F.expr("sort_array(collect_set(array(first, last)))"))


def _extract_phrases(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    prefix_lens = 1 << np.arange(NUM_DOUBLINGS)[:, None]
    for batch in batches:
        for chunk in iter_slices(batch["text"], 2 * MIB):
            digests, metadata = [], []
            for row_idx, text in enumerate(batch["text"][chunk].to_pylist()):
                offsets, _, _, phrases, hops = find_anchors(text, length)
                (position,) = phrases.nonzero()
                bounds = zip(
                    offsets[position].tolist(),
                    (offsets[hops[1, position]] + GRAM_BYTES).tolist(),
                )
                digests += [
                    xxhash.xxh3_128_digest(text[start:end]) for start, end in bounds
                ]
                # The last step overlaps the already ranked prefix, so that no rank extends beyond its core.
                steps = (
                    hops[
                        np.clip(phrases[position] - prefix_lens, 0, prefix_lens),
                        position,
                    ]
                    - position
                )
                metadata.append(
                    (
                        np.full(len(position), row_idx),
                        position,
                        phrases[position],
                        *steps,
                    )
                )
            doc_idx, *columns = np.concatenate(metadata, axis=1).astype(np.int32)
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [*batch["node"][chunk].take(doc_idx).flatten(), high, low, *columns],
                _PHRASE_COLUMNS,
            )


def _slice_contexts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], MIB):
            rows = batch[chunk]
            metadata = []
            before = []
            after = []
            for row_idx, (text, cores) in enumerate(
                zip(rows["text"].to_pylist(), rows["cores"])
            ):
                offsets, first, last, phrases, hops = find_anchors(text, length)
                occurrences = cores.values.flatten().to_numpy().reshape(-1, 2)
                position, core = occurrences[(first <= last)[occurrences[:, 0]]].T
                start, end = (
                    offsets[position],
                    offsets[hops[phrases[position], position]] + GRAM_BYTES,
                )
                before += [
                    text[a:b] for a, b in zip(first[position].tolist(), start.tolist())
                ]
                after += [
                    text[a : b + length]
                    for a, b in zip(end.tolist(), last[position].tolist())
                ]
                metadata.append(
                    (np.full(len(core), row_idx), start, core, length - (end - start))
                )
            doc_idx, anchor, core, slack = np.concatenate(metadata, axis=1)
            contexts = pa.record_batch(
                {
                    "node": rows["node"].take(doc_idx),
                    "anchor": anchor,
                    "core": core,
                    "slack": slack,
                    "before": pa.array(before, pa.binary()),
                    "after": pa.array(after, pa.binary()),
                }
            )
            yield flag_redundant_occurrences(prune_periodic_runs(contexts, length))


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts.to_pylist(), removed.to_pylist())
    return pa.array(
        [strip_spans(text, spans) if spans else None for text, spans in pairs],
        pa.binary(),
    )
