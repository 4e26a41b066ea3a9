"""Allow or block URLs using host and path rules, without joining pages to rules.

Each URL expands to a few candidate keys: every host suffix combined with every path prefix whose length
matches that of a rule's path. The candidate keys of all pages form the universe of a Bloom filter cascade,
which gives tasks an exact test for whether a key is a rule. A second cascade, built over the rules only,
identifies the block rules.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwave.llm.cascade import build_cascade
from joinwave.llm.rows import valid_text, with_derived_columns

ALLOW, BLOCK = "allow", "block"

# Captures the host and path after the first "://".
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host
    and all subdomains when its path is a prefix of the URL's path, and is reported as host plus path.
    The longest match takes precedence, with ties going to the longer host. A rule listed with both verdicts
    blocks, and unmatched URLs get ``default``. A null rule path is treated as empty, and a rule without a
    host never matches.

    The host is the text between ``://`` and the path, including the port, with ASCII letters lowercased.
    Host and path are empty if the URL is null or has no ``://``. ``pages`` is scanned more than once and must
    not change between scans, because the cascade is exact only for the keys it was built from.
    """
    path = F.coalesce("path", F.lit(""))
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"), path.alias("path"), "verdict"
    )
    rules = rules.filter(
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    rules = rules.withColumn("key", F.concat("host", "path"))
    max_labels, path_lengths = rules.agg(
        F.max(F.size(_host_labels())), F.collect_set(F.length("path"))
    ).first()

    host, path = (
        F.regexp_extract(valid_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _lower_ascii(host), "path": path})
    candidate_keys = _candidate_rule_keys(max_labels or 1, sorted(path_lengths) or [0])
    rule_cascade = build_cascade(
        rules, parsed_df.select(F.explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(rules.filter(F.col("verdict") == BLOCK), rules)

    @F.arrow_udf("rule string, blocks boolean")
    def find_best_rule(keys_per_url: pa.Array) -> pa.Array:
        is_rule = rule_cascade.contains(keys_per_url.flatten())
        matched_keys = keys_per_url.flatten().filter(is_rule)
        url_indices = np.repeat(
            np.arange(len(keys_per_url)), keys_per_url.value_lengths().to_numpy()
        )[is_rule]
        # The sort is stable and longer hosts come later, so the last rule for each URL is its best match.
        order = np.lexsort([pc.utf8_length(matched_keys).to_numpy(), url_indices])
        best_indices = order[np.diff(url_indices, append=-1) != 0]
        best_index_by_url = np.full(len(keys_per_url), -1)
        best_index_by_url[url_indices[best_indices]] = best_indices
        matches = pa.StructArray.from_arrays(
            [matched_keys, pa.array(block_cascade.contains(matched_keys))],
            ["rule", "blocks"],
        )
        return matches.take(pa.array(best_index_by_url, mask=best_index_by_url < 0))

    return with_derived_columns(
        parsed_df,
        find_best_rule(candidate_keys),
        lambda best_match: {
            "rule": best_match.rule,
            "verdict": F.when(best_match.blocks, BLOCK)
            .when(~best_match.blocks, ALLOW)
            .otherwise(default),
        },
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_labels() -> Column:
    return F.split("host", r"\.")


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return all rule keys that could match a row's ``host`` and ``path``, shortest host first."""
    num_suffixes = F.least(F.size(_host_labels()), F.lit(max_labels))

    def build_key(index: Column) -> Column:
        num_labels = (index / len(path_lengths)).cast("int") + 1
        length = F.lit(path_lengths)[index % len(path_lengths)]
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        )
        return F.when(
            length <= F.length("path"), F.concat(host_suffix, F.left("path", length))
        )

    return F.array_compact(
        F.transform(
            F.sequence(F.lit(0), num_suffixes * len(path_lengths) - 1), build_key
        )
    )
