"""The warehouse: catalog tables and views, with one schema per model layer."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.storage import (
    create_marker,
    escape_glob,
    find_paths,
    join_path,
    qualify_path,
    scratch_folder,
)

LAYERS = ("staging", "intermediate", "mart")

_VERSION_MARKER = "_VERSION_"


class TableName(NamedTuple):
    """Identifier of a table or view: its layer and its name within that layer."""

    layer: str
    name: str


# The table that ingestion writes and the models read.
LOAD_TABLE = TableName("staging", "raw_matches")


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root`` and registered in the session catalog.

    ``schemas`` maps layers to custom schemas; unmapped layers use ``default_schema``.
    """

    spark: SparkSession
    root: str
    default_schema: str = "scorebook"
    schemas: Mapping[str, str | None] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, with unique schema names."""
        name = f"scorebook_{uuid.uuid4().hex[:12]}"
        schemas = {layer: f"{name}_{layer}" for layer in LAYERS}
        return cls(spark, scratch_folder(spark, "warehouse"), name, schemas)

    def schema_of(self, layer: str) -> str:
        """Return the layer's custom schema name, trimmed and unprefixed, or the default schema."""
        return (self.schemas.get(layer) or "").strip() or self.default_schema

    def name_of(self, table: TableName) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{_quote_identifier(self.schema_of(table.layer))}.{_quote_identifier(table.name)}"

    def holds(self, table: TableName) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def is_view(self, table: TableName) -> bool:
        """Return whether the name refers to a view."""
        return self.spark.catalog.getTable(self.name_of(table)).tableType == "VIEW"

    def table(self, table: TableName) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(self.name_of(table))

    def replace_view(self, view: TableName, query: str) -> DataFrame:
        """Create or replace a view from ``query``. It reflects later changes to its source tables."""
        self._create_schema(view.layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}")
        return self.table(view)

    def replace_table(self, table: TableName, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents.

        Each table alternates between two directories (slots). Data is written to the inactive slot
        before the catalog is updated, so a failed write leaves the table unchanged.
        """
        stored_tables = self._stored_tables(table.layer, escape_glob(table.name))
        version, active_slot = stored_tables.get(table, (0, "b"))
        target_dir = self._folder(*table, "a" if active_slot == "b" else "b")
        df.write.mode("overwrite").parquet(target_dir)
        create_marker(
            self.spark, join_path(target_dir, f"{_VERSION_MARKER}{version + 1}")
        )
        return self.attach_table(table, target_dir, df.schema)

    def attach_stored_tables(self) -> "Warehouse":
        """Register the tables under ``root``, for catalogs that do not persist across sessions."""
        layer_by_schema = {self.schema_of(layer): layer for layer in LAYERS}
        for layer in layer_by_schema.values():
            for table, (_, slot) in self._stored_tables(layer).items():
                table_dir = self._folder(*table, slot)
                self.attach_table(
                    table, table_dir, self.spark.read.parquet(table_dir).schema
                )
        return self

    def attach_table(
        self, table: TableName, path: str, schema: StructType
    ) -> DataFrame:
        """Register existing Parquet files as an external table, without copying them."""
        name = self.name_of(table)
        location = _quote_literal(qualify_path(self.spark, path))
        self._create_schema(table.layer)
        if self.holds(table):
            if self.table(table).schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
                self.spark.catalog.refreshTable(name)
                return self.table(table)
            self.spark.sql(f"DROP TABLE {name}")
        columns_ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {location}"
        )
        return self.table(table)

    def _create_schema(self, layer: str) -> None:
        name = _quote_identifier(self.schema_of(layer))
        location = qualify_path(self.spark, self._folder(layer))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
        )

    def _stored_tables(
        self, layer: str, name_glob: str = "*"
    ) -> dict[TableName, tuple[int, str]]:
        """Return the latest committed version and its slot for each matching table."""
        latest_versions: dict[TableName, tuple[int, str]] = {}
        for path in find_paths(
            self.spark, self._folder(layer), f"{name_glob}/?/{_VERSION_MARKER}*"
        ):
            name, slot, marker = path.split("/")[-3:]
            table = TableName(layer, name)
            candidate = (int(marker.removeprefix(_VERSION_MARKER)), slot)
            latest_versions[table] = max(
                candidate, latest_versions.get(table, candidate)
            )
        return latest_versions

    def _folder(self, layer: str, *parts: str) -> str:
        return join_path(self.root, self.schema_of(layer), *parts)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
