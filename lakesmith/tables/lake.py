"""The bronze, silver and gold layers and the locations of their tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import SparkSession

from lakesmith.errors import LakeError
from lakesmith.scratch import new_scratch_path
from lakesmith.tables.folders import Folder
from lakesmith.tables.table import DEFAULT_CODEC, Table

LAYERS = ("bronze", "silver", "gold")
DEFAULT_NAMESPACE = "tpch"

_NAME_PATTERN = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)


@dataclass(frozen=True)
class Lake:
    """A data lake's layer locations, default namespace and compression codecs for new tables.

    A namespace is a folder within a layer, created implicitly with its first table.
    """

    spark: SparkSession
    locations: Mapping[str, str]
    namespace: str = DEFAULT_NAMESPACE
    codecs: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ) -> Self:
        """Return a lake with its `bronze`, `silver` and `gold` folders under `root`."""
        root = str(root).rstrip("/")
        return cls(spark, {layer: f"{root}/{layer}" for layer in LAYERS}, namespace)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty lake in shared scratch space, for jobs that are not given a lake."""
        return cls.under(spark, new_scratch_path(spark, "lake"))

    def with_codec(self, layer: str, codec: str) -> Self:
        """Return a copy that uses the given Parquet codec for new tables in `layer`."""
        return replace(self, codecs={**self.codecs, layer: codec})

    def table(self, layer: str, name: str, namespace: str | None = None) -> Table:
        """Return a handle to a table, which may not exist yet."""
        location = f"{self.namespace_location(layer, namespace)}/{_validate_name(name)}"
        return Table(
            self.spark,
            location,
            f"{layer}.{name}",
            self.codecs.get(layer, DEFAULT_CODEC),
        )

    def bronze(self, name: str) -> Table:
        """Return a table in the bronze layer (raw data)."""
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        """Return a table in the silver layer (filtered and joined data)."""
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        """Return a table in the gold layer (final results)."""
        return self.table("gold", name)

    def namespace_location(self, layer: str, namespace: str | None = None) -> str:
        """Return the path of `namespace`, which defaults to the lake's namespace."""
        return f"{self._location(layer)}/{_validate_name(namespace or self.namespace)}"

    def namespaces(self, layer: str) -> list[str]:
        """List the namespaces in a layer."""
        return self._named_folders(self._location(layer))

    def tables(self, layer: str, namespace: str | None = None) -> dict[str, Table]:
        """Return the committed tables in a namespace, keyed by unqualified name."""
        names = self._named_folders(self.namespace_location(layer, namespace))
        candidates = {name: self.table(layer, name, namespace) for name in names}
        return {name: table for name, table in candidates.items() if table.exists()}

    def _location(self, layer: str) -> str:
        if layer not in self.locations:
            raise LakeError(f"No location is given for the layer {layer!r}.")
        return str(self.locations[layer]).rstrip("/")

    def _named_folders(self, location: str) -> list[str]:
        return [
            name
            for name in Folder(self.spark, location).subfolders()
            if _NAME_PATTERN.fullmatch(name)
        ]


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise LakeError(
            f"{name!r} is not a valid name: use letters, digits and inner underscores."
        )
    return name
