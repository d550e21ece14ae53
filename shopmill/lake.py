"""Storage paths and catalog names for a shop's tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmill.functions.columns import quoted
from shopmill.session import create_scratch_folder
from shopmill.sources import catalog
from shopmill.sources.audit_log import AuditLog
from shopmill.sources.batches import BatchTable
from shopmill.sources.files import Journal
from shopmill.sources.marts import MartTable
from shopmill.sources.snapshots import SnapshotTable
from shopmill.sources.topics import FolderTopic
from shopmill.sources.upserts import UpsertTable
from shopmill.tables import LoadStrategy, TableSpec

ZONES = (
    "landing",
    "topics",
    "bronze",
    "silver",
    "gold",
    "warehouse",
    "quarantine",
    "quality",
    "audit",
    "state",
    "checkpoints",
)


class Lake:
    """Resolves storage paths and catalog names for one shop.

    Tables are stored at ``<root>/<zone>/<table>`` unless ``zones`` overrides the zone's base
    path. Catalog tables are registered as ``<name>_<layer>.<table>`` in ``catalog_name``, which
    defaults to the current catalog. ``file_format`` can be 'parquet', 'orc' or any other Spark
    file source that preserves data types. Migrated silver tables keep their own format.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "shop",
        zones: Mapping[str, str] | None = None,
        *,
        file_format: str = catalog.DEFAULT_FORMAT,
        catalog_name: str | None = None,
    ) -> None:
        unknown_zones = set(zones or ()) - set(ZONES)
        if unknown_zones:
            raise ValueError(
                f"Unknown zones {sorted(unknown_zones)}; the zones are {list(ZONES)}."
            )
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"{name!r} is not a plain identifier.")
        self.spark = spark
        self.name = name
        self.file_format = file_format
        self._catalog_name = catalog_name
        self._qualifier = f"{quoted(catalog_name)}." if catalog_name else ""
        self._zones = {zone: f"{root.rstrip('/')}/{zone}" for zone in ZONES} | dict(
            zones or {}
        )
        self._namespaces: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake on shared storage for the lifetime of the application."""
        return cls(
            spark, create_scratch_folder(spark), f"scratch_{uuid.uuid4().hex[:12]}"
        )

    def folder(self, zone: str, table: str) -> str:
        return f"{self._zones[zone]}/{table}"

    def namespace(self, layer: str) -> catalog.Namespace:
        """Return the catalog namespace for a layer."""
        catalog_name = self._catalog_name or self.spark.catalog.currentCatalog()
        return catalog.Namespace(catalog_name, f"{self.name}_{layer}")

    def table_name(self, layer: str, table: str) -> str:
        """Return a table's qualified name, creating the layer's namespace if needed."""
        namespace = f"{self._qualifier}{self.name}_{layer}"
        with self._lock:
            if namespace not in self._namespaces:
                catalog.create_namespace(self.spark, namespace, self._zones[layer])
                self._namespaces.add(namespace)
        return f"{namespace}.{table}"

    def register(
        self, layer: str, table: str, path: str, schema: StructType | None = None
    ) -> str:
        """Register existing files as a table in a layer and return its name. Idempotent."""
        name = self.table_name(layer, table)
        catalog.register_table(self.spark, name, path, schema, self.file_format)
        return name

    def checkpoint(self, job_name: str) -> str:
        return self.folder("checkpoints", job_name)

    def topic(self, table: str) -> FolderTopic:
        return FolderTopic(self.folder("topics", table))

    def bronze(self, table: str) -> BatchTable:
        return self.batches("bronze", table)

    def dimension(self, table: str) -> SnapshotTable:
        return self.snapshots("silver", table)

    def facts(self, table: str, date_column: str | None = None) -> BatchTable:
        """Return a silver fact table that partitions new rows by the month of ``date_column``."""
        location = self._moves(table).latest() or {
            "folder": table,
            "format": self.file_format,
        }
        folder = self.folder("silver", location["folder"])
        name = self.table_name("silver", table)
        month_expr = date_column and f"trunc({quoted(date_column)}, 'month')"
        return BatchTable(self.spark, folder, name, month_expr, location["format"])

    def move_facts(self, table: str, folder: str, file_format: str) -> None:
        """Record a fact table's new silver folder and file format for all subsequent runs."""
        journal = self._moves(table)
        journal.add({"folder": folder, "format": file_format}, after=journal.latest())

    def mart(self, table: str) -> MartTable:
        name = self.table_name("gold", table)
        return MartTable(self.spark, name, self.folder("gold", table), self.file_format)

    def quarantine(self, layer: str, table: str) -> BatchTable:
        """Return the quarantine table for rows rejected while loading into a layer."""
        return self.batches("quarantine", f"{layer}/{table}")

    def quality(self, table: str) -> BatchTable:
        """Return the table holding data quality metrics for every load of ``table``."""
        return self.batches("quality", table)

    def batches(self, zone: str, table: str, period: str | None = None) -> BatchTable:
        return BatchTable(
            self.spark, self.folder(zone, table), None, period, self.file_format
        )

    def snapshots(self, zone: str, table: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.folder(zone, table), self.file_format)

    def upserts(
        self,
        zone: str,
        table: str,
        schema: StructType,
        keys: Sequence[str],
        version_columns: Sequence[str],
    ) -> UpsertTable:
        folder = self.folder(zone, table)
        return UpsertTable(
            self.spark,
            folder,
            schema,
            keys,
            version_columns,
            file_format=self.file_format,
        )

    @property
    def audit(self) -> AuditLog:
        return AuditLog(self.spark, self._zones["audit"])

    def silver(self, table: TableSpec) -> DataFrame:
        """Read a silver table: dimensions by path, fact tables by catalog name."""
        if table.strategy is not LoadStrategy.APPEND:
            return self.dimension(table.name).read()
        return self.named_facts(table.name).select(*table.columns)

    def named_facts(self, table: str) -> DataFrame:
        """Read all stored columns of a fact table via the catalog, using a fresh file listing."""
        fact_table = self.facts(table)
        if self.spark.catalog.tableExists(fact_table.name):
            self.spark.catalog.refreshTable(fact_table.name)
        else:
            fact_table.declare(fact_table.schema())
        return self.spark.table(fact_table.name)

    def _moves(self, table: str) -> Journal:
        return Journal(self.spark, self.folder("silver", f"_moves/{table}"))
