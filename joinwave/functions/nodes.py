"""Encoding of keys from any module into a single string column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from joinwave.functions.columns import quote_identifier, text_literal


class NodeCodec:
    """Encodes a (module, key) pair as a *node* id: the module index followed by the key as a string.

    Node ids are cheaper to shuffle than pairs and have the same sort order: module name, then key.
    """

    def __init__(self, modules: Iterable[str]) -> None:
        self._modules = sorted(set(modules))
        self._width = len(str(len(self._modules)))

    def node(self, module: str, key_column: str) -> Column:
        """Encode a module's key column as node ids. Null keys yield null."""
        return F.expr(
            f"concat('{self._tag(module)}', CAST({quote_identifier(key_column)} AS string))"
        )

    def encode(self) -> Column:
        """Encode the ``module`` and ``pk`` columns as a node id. Unknown modules yield null."""
        cases = " ".join(
            f"WHEN {text_literal(name)} THEN '{self._tag(name)}'"
            for name in self._modules
        )
        return F.expr(f"concat(CASE module {cases} END, pk)")

    def decode(self, node_column: str = "node", prefix: str = "") -> list[Column]:
        """Decode a node id column into ``<prefix>module`` and ``<prefix>pk`` columns."""
        cases = " ".join(
            f"WHEN '{self._tag(name)}' THEN {text_literal(name)}"
            for name in self._modules
        )
        return [
            F.expr(
                f"CASE left({node_column}, {self._width}) {cases} END AS {prefix}module"
            ),
            F.expr(f"substr({node_column}, {self._width + 1}) AS {prefix}pk"),
        ]

    def _tag(self, module: str) -> str:
        return str(self._modules.index(module)).zfill(self._width)
