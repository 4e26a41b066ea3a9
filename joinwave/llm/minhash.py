"""MinHash signatures (Broder, 1997) and near-duplicate clustering by locality-sensitive hashing (LSH).

Each text is represented as a set of word shingles, with A-Z lowercased. Its signature holds the minimum of
that set under each hash permutation; the fraction of positions where two signatures match estimates the
Jaccard similarity of the sets. Texts with no words, including nulls, match only each other.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.llm.batches import (
    MIB,
    map_slices,
    counts_to_offsets,
    segment_sums,
    iter_slices,
)
from joinwave.llm.rows import join_results, document_node_key, node_to_id, text_bytes
from joinwave.llm.tiles import (
    FOREST_SCHEMA,
    Tile,
    compare_in_tiles,
    connected_components,
)
from joinwave.llm.words import split_shingles
from joinwave.operators.joins import semi_join
from joinwave.sources.scratch import materialize, scratch_scope, write_scratch

# Base of the polynomial hash over a shingle's bytes, and the multiplier for its final bit mixing.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xD6E8FEB86659FD93

_SLICE_BYTES = MIB // 4
_SHINGLE_BATCH_SIZE = 1024

# Each text counts as at least this many bytes towards a block, which bounds the number of pairs per tile.
_MIN_TEXT_BYTES = 4096


class MinHash(NamedTuple):
    """MinHash and LSH parameters. The defaults give a false negative rate of 1 in 20,000 at similarity 0.8."""

    shingle_words: int = 5
    permutations: int = 128
    band_rows: int = 5
    seed: int = 0

    def signature(self, text: Column | str) -> Column:
        """Return the MinHash signature of ``text`` as an array with one integer per permutation."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return _to_list_array(self.minima(self.shingles(texts)).view(np.int32))

        @F.arrow_udf("array<int>")
        def signature_udf(texts: pa.Array) -> pa.Array:
            return map_slices(compute_signatures, texts, _SLICE_BYTES)

        return signature_udf(text_bytes(text))

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's 64-bit shingle hashes, including duplicates, or a single zero if it has no words."""
        hashes_per_text = []
        for row_slice in iter_slices(texts, _SLICE_BYTES):
            data, starts, ends, text_offsets = split_shingles(
                texts[row_slice], self.shingle_words
            )
            # A prefix-sum difference is the shingle's hash times a position-dependent power; rescale to cancel it.
            powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
            prefix_sums = np.cumsum(data * powers[:-1])
            hashes = (
                (prefix_sums[ends - 1] - prefix_sums[starts - 1])
                * powers[len(data) - starts]
                * pow(_HASH_BASE, -len(data), 2**64)
            )
            hashes = (hashes ^ (hashes >> 32)) * _MIX_MULTIPLIER
            hashes_per_text += [
                text_hashes if len(text_hashes) else np.zeros(1, np.uint64)
                for text_hashes in np.split(hashes, text_offsets[1:-1])
            ]
        return hashes_per_text

    def minima(self, shingles: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per text. Each permutation is ``a * x + b`` modulo 2^32, with ``a`` odd."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, self.permutations, 1), np.uint32
        )
        multipliers |= 1
        signatures = np.full((len(shingles), self.permutations), 2**32 - 1, np.uint32)
        for signature, hashes in zip(signatures, shingles):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * (
                    hashes[start : start + _SHINGLE_BATCH_SIZE] >> 32
                ).astype(np.uint32)
                permuted += increments
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures

    def bands(self, shingles: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH band hashes per text. Each band has its own hash function to keep bands distinct."""
        shape = self.permutations // self.band_rows, self.band_rows
        multipliers = (
            np.random.default_rng([self.seed, 1]).integers(0, 2**64, shape, np.uint64)
            | 1
        )
        return (
            (
                self.minima(shingles)[:, : multipliers.size].reshape(-1, *shape)
                * multipliers
            )
            .sum(axis=2)
            .view(np.int64)
        )


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate Jaccard similarity (0 to 1) as the fraction of positions where two signatures match."""
    matches = F.array_remove(
        F.zip_with(first, second, lambda left, right: left == right), False
    )
    return F.size(matches) / F.size(first)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as eight lowercase hexadecimal digits per permutation."""
    return F.lower(
        F.array_join(
            F.transform(
                signature, lambda value: F.right(F.hex(value + 2**33), F.lit(8))
            ),
            "",
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    block_bytes: int = 4 * MIB,
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the smallest id in its connected component, for every row of ``docs``.

    Texts that share an LSH band are candidates, and get an edge if the Jaccard similarity of their shingle
    sets is at least ``threshold``. Identical texts are deduplicated before the search. Candidates are grouped,
    and each is first compared with its group's smallest node, which resolves true duplicates in linear time.
    The rest are compared with all their candidates, in tiles of two blocks of ``block_bytes``.

    Duplicate rows are preserved, and rows that share only an id are treated as separate documents.
    ``class_id`` is null only if the cluster has no non-null id.
    """

    @F.arrow_udf("array<long>")
    def bands_udf(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: _to_list_array(minhash.bands(minhash.shingles(chunk))),
            texts,
            _SLICE_BYTES,
        )

    texts = docs.select(document_node_key().alias("node"), text_bytes().alias("text"))
    with scratch_scope(docs.sparkSession) as persist_result:
        doc_bands = write_scratch(
            texts.select("node", bands_udf("text").alias("bands"))
        )
        content_key = F.expr("struct(node.digest AS text, xxhash64(bands) AS bands)")
        dedup_aggs = (
            F.expr("min(node) AS node"),
            F.expr("first(bands) AS bands"),
            F.expr("count(*) AS copies"),
        )
        distinct_docs = write_scratch(
            doc_bands.groupBy(content_key.alias("content")).agg(*dedup_aggs)
        )

        edges = _verify_candidates(
            _find_candidates(texts, distinct_docs), minhash, threshold, block_bytes
        )
        duplicates = distinct_docs.join(
            connected_components(edges), "node", "left"
        ).filter("copies > 1 OR leader IS NOT NULL")
        leaders = materialize(
            duplicates.selectExpr("content", "coalesce(leader, node) AS leader")
        )
        clusters = join_results(
            doc_bands,
            content_key,
            leaders,
            lambda matched: {
                "class_id": node_to_id(F.coalesce(matched.leader, "node"))
            },
        )
        return persist_result(
            clusters.select(node_to_id(F.col("node")).alias("doc_id"), "class_id")
        )


def _find_candidates(texts: DataFrame, distinct_docs: DataFrame) -> DataFrame:
    """Return ``node``, ``text`` and ``group`` (the component's smallest node) for texts connected by shared bands."""
    node_bands = distinct_docs.selectExpr("node", "explode(bands) AS band")
    shared_bands = materialize(
        node_bands.groupBy("band").count().filter("count > 1").select("band")
    )
    collisions = write_scratch(semi_join(node_bands, ["band"], shared_bands))
    buckets = materialize(collisions.groupBy("band").agg(F.min("node").alias("root")))
    star_edges = join_results(
        collisions, F.col("band"), buckets, lambda bucket: {"root": bucket.root}
    )
    components = connected_components(
        write_scratch(star_edges.select("node", "root").distinct())
    )
    groups = materialize(
        components.union(components.select("leader", "leader").distinct())
    )
    candidates = join_results(
        texts, F.col("node"), groups, lambda matched: {"group": matched.leader}
    )
    return write_scratch(candidates.filter("group IS NOT NULL"))


def _verify_candidates(
    candidates: DataFrame, minhash: MinHash, threshold: float, block_bytes: int
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        matches = []
        for row_slice in iter_slices(left_texts, _SLICE_BYTES):
            for left, right in zip(
                minhash.shingles(left_texts[row_slice]),
                minhash.shingles(right_texts[row_slice]),
            ):
                union_size = len(_sorted_unique(np.concatenate([left, right])))
                matches.append(
                    (
                        len(_sorted_unique(left))
                        + len(_sorted_unique(right))
                        - union_size
                    )
                    / union_size
                    >= threshold
                )
        return pa.array(matches, pa.bool_())

    leader_texts = materialize(
        candidates.filter("node = group")
        .select("group", "text")
        .dropDuplicates(["group"])
    )
    pairs = join_results(
        candidates.filter("node != group"),
        F.col("group"),
        leader_texts,
        lambda matched: {"other": matched.text},
    )
    comparisons = write_scratch(
        pairs.select(
            "node", "group", is_near_duplicate("text", "other").alias("settled")
        ).distinct()
    )

    group_status = comparisons.groupBy("group").agg(
        F.expr("count(*) > 1 AND NOT every(settled) AS open")
    )
    node_status = materialize(
        semi_join(
            comparisons,
            ["group"],
            materialize(group_status.filter("open").select("group")),
        )
    )
    remaining = join_results(
        candidates,
        F.col("node"),
        node_status,
        lambda matched: {"settled": matched.settled},
    ).filter("settled IS NOT NULL")
    link_tile = partial(_link_tile, minhash=minhash, threshold=threshold)
    row_size = F.greatest(F.length("text"), F.lit(_MIN_TEXT_BYTES))
    forest = compare_in_tiles(
        remaining, link_tile, FOREST_SCHEMA, block_bytes, row_size, F.col("settled")
    )
    return write_scratch(
        forest.union(comparisons.filter("settled").select("node", "group"))
    )


def _link_tile(tile: Tile, minhash: MinHash, threshold: float) -> pa.Table:
    shingle_sets = [
        _sorted_unique(hashes) for hashes in minhash.shingles(tile.rows["text"])
    ]
    bands = minhash.bands(shingle_sets)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    shingles, shingle_ids = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    offsets = counts_to_offsets(sizes)
    second_ids = shingle_ids[offsets[tile.second.start] :]
    second_offsets = counts_to_offsets(sizes[tile.second])

    adjacency = np.zeros((len(sizes[tile.first]), len(sizes[tile.second])), bool)
    for row, edges in enumerate(adjacency):
        is_candidate = (bands[tile.second] == bands[row]).any(axis=1)
        if is_candidate.any():
            shingle_mask = np.zeros(len(shingles), np.uint8)
            shingle_mask[shingle_ids[offsets[row] : offsets[row + 1]]] = 1
            intersection_sizes = segment_sums(
                shingle_mask.take(second_ids), second_offsets, np.int32
            )
            edges[:] = is_candidate & (
                intersection_sizes
                / (sizes[row] + sizes[tile.second] - intersection_sizes)
                >= threshold
            )
    return tile.forest(*tile.pairs(*np.nonzero(adjacency)))


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
