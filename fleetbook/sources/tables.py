"""Declared schemas and readers for the inventory tables.

Every table is read with its declared schema, never an inferred one: ids are
64-bit, the ``enabled`` flag is an integer (a flag of 2 means disabled and must
not turn into ``true``), and variables are raw text parsed later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

# Declared schemas of the inventory tables, in column order.
SCHEMAS: dict[str, str] = {
    "inv_group": "id BIGINT, name STRING, variables STRING, enabled INT",
    "inv_host": "id BIGINT, host STRING, hostname STRING, variables STRING, enabled INT",
    "inv_hostgroups": "id BIGINT, host_id BIGINT, group_id BIGINT",
    "inv_childgroups": "id BIGINT, child_id BIGINT, parent_id BIGINT",
    "inv_host_intake": ("change_id BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP, "
                        "op STRING, host STRING, hostname STRING, variables STRING, "
                        "enabled INT, source STRING"),
    "inv_lookups": ("request_id BIGINT, requested_at TIMESTAMP, kind STRING, "
                    "target STRING, client STRING"),
    "inv_host_revisions": "revision_id BIGINT, host_id BIGINT, revised_at TIMESTAMP, variables STRING",
    "inv_snapshots": "snapshot_id BIGINT, created_at TIMESTAMP, reason STRING",
    "inv_answers": "answer_id BIGINT, request_id BIGINT, snapshot_id BIGINT, took_ms BIGINT",
    "inv_arrivals": "request_id BIGINT, arrived_at TIMESTAMP",
}

CORE_TABLES = ("inv_group", "inv_host", "inv_hostgroups", "inv_childgroups")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


@dataclass(frozen=True)
class InventoryTables:
    """The four source tables of one inventory state."""

    group: DataFrame
    host: DataFrame
    hostgroups: DataFrame
    childgroups: DataFrame

    def replace(self, **changes: DataFrame) -> "InventoryTables":
        values = {"group": self.group, "host": self.host,
                  "hostgroups": self.hostgroups, "childgroups": self.childgroups}
        values.update(changes)
        return InventoryTables(**values)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    df = spark.read.schema(schema_of(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df


def read_inventory(spark: SparkSession, folder: str) -> InventoryTables:
    """Read the four source tables from a folder of Parquet files."""
    return InventoryTables(*(read_table(spark, folder, n) for n in CORE_TABLES))


def check_flag_types(name: str, df: DataFrame) -> DataFrame:
    """Refuse a table whose columns do not have the declared types.

    A database driver that maps a one-digit integer to a boolean would read a
    flag of 2 as ``true``; such a read is rejected instead of being cast back.
    """
    declared = schema_of(name)
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    for field in declared.fields:
        got = actual.get(field.name.lower())
        if got is None:
            raise ValueError(f"{name}: column {field.name} is missing")
        if isinstance(got, BooleanType) and field.name == "enabled":
            raise ValueError(f"{name}: the enabled flag was read as boolean; "
                             "read it as an integer (for MySQL: tinyInt1isBit=false)")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_jdbc_table(spark: SparkSession, url: str, name: str, table: str | None = None,
                    properties: dict[str, str] | None = None, num_partitions: int = 1,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read one table over JDBC, split into id ranges for parallel reads.

    ``bounds`` gives the id range used to cut ``num_partitions`` slices; rows
    outside it still land in the first or last slice. The column types are
    checked against the declared schema.
    """
    props = dict(properties or {})
    key = SCHEMAS[name].split(" ", 1)[0]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    for k, v in props.items():
        reader = reader.option(k, v)
    if num_partitions > 1 and bounds is not None:
        reader = (reader.option("partitionColumn", key)
                  .option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(num_partitions)))
    return check_flag_types(name, reader.load())


def read_jdbc_inventory(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                        num_partitions: int = 1,
                        bounds: dict[str, tuple[int, int]] | None = None) -> InventoryTables:
    """Read the four source tables over JDBC, each split into id ranges.

    ``bounds`` maps a table name to the id range used to cut its
    ``num_partitions`` slices; a table without bounds is read in one slice.
    Stage the result with ``stage_tables`` so later jobs read one fixed state.
    """
    bounds = bounds or {}
    return InventoryTables(*(read_jdbc_table(spark, url, n, properties=properties,
                                             num_partitions=num_partitions, bounds=bounds.get(n))
                             for n in CORE_TABLES))


def stage_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write one staged Parquet copy of each table under ``out_dir``.

    Values are copied exactly. The copies are written into a new folder so a
    later job reads one fixed state even if the source keeps changing.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        check_flag_types(name, df).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
