"""Readers for the inventory tables: Parquet folders and JDBC databases."""

from fleetbook.sources.tables import (
    SCHEMAS, InventoryTables, read_inventory, read_table, read_jdbc_table, read_jdbc_inventory,
    check_flag_types, stage_tables,
)

__all__ = ["SCHEMAS", "InventoryTables", "read_inventory", "read_table",
           "read_jdbc_table", "read_jdbc_inventory", "check_flag_types", "stage_tables"]
