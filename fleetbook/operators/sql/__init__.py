"""Reference SQL (DuckDB dialect) stating what some reports return.

Each file is a standalone query over tables registered under their own names
(``inv_group``, ``inv_host``, ...). The test suite runs them beside the Spark
jobs as an independent statement of the expected rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
