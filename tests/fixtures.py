"""A small hand-built inventory (made up for the tests) and its expected listing."""

from __future__ import annotations

import copy
import os

from fleetbook.sources.tables import SCHEMAS

# Rows in the column order of the declared schemas.
GOLDEN = {
    "inv_group": [
        (1, "web", '{"port":80}', 1),
        (2, "db", "{}", 1),
        (3, "prod", None, 1),
        (4, "site", '{"dc":"x"}', 1),
        (5, "old", "{broken", 0),
        (6, "idle", "{}", 1),
        (7, "edge", None, 1),
        (8, "odd", "{}", 2),
        (9, "tools", '{"t":true}', 1),
    ],
    "inv_host": [
        (1, "10.0.0.1", "zulu", '{"cpu":4,"tags":["a","b"]}', 1),
        (2, "10.0.0.2", "alpha", None, 1),
        (3, "db.example.test", "mike", '{"inventory_hostname":"stale","opt":null}', 1),
        (4, "10.0.0.4", "delta", "{broken", 0),
        (5, "10.0.0.5", "echo", "{broken", 1),
        (6, "10.0.0.6", "fox", "{}", 1),
        (7, "10.0.0.7", "golf", " \t\n", 1),
    ],
    "inv_hostgroups": [
        (1, 1, 1), (2, 2, 1), (3, 1, 2), (4, 3, 2), (5, 4, 6),
        (6, 4, 1), (7, 6, 5), (8, 6, 8), (9, 7, 7),
    ],
    "inv_childgroups": [
        (1, 1, 3), (2, 2, 3), (3, 6, 3), (4, 5, 3),
        (5, 3, 4), (6, 1, 7), (7, 7, 9), (8, 2, 5),
    ],
    "inv_host_intake": [],
    "inv_lookups": [],
}

EXPECTED_DOCUMENT = {
    "_meta": {"hostvars": {
        "10.0.0.1": {"cpu": 4, "inventory_hostname": "zulu", "tags": ["a", "b"]},
        "10.0.0.2": {"inventory_hostname": "alpha"},
        "10.0.0.7": {"inventory_hostname": "golf"},
        "db.example.test": {"inventory_hostname": "mike", "opt": None},
    }},
    "db": {"hosts": ["db.example.test", "10.0.0.1"], "vars": {}},
    "edge": {"children": ["web"], "hosts": ["10.0.0.7"]},
    "prod": {"children": ["db", "web"]},
    "tools": {"children": ["edge"], "vars": {"t": True}},
    "web": {"hosts": ["10.0.0.2", "10.0.0.1"], "vars": {"port": 80}},
}


def golden(**changes) -> dict:
    tables = copy.deepcopy(GOLDEN)
    for name, rows in changes.items():
        tables[name] = rows
    return tables


def write_tables(spark, tables: dict, folder: str) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
