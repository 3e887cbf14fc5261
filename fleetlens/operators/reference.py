"""Reference SQL of the reports, in the DuckDB dialect.

Each ``sql/<report>.sql`` states what one report returns, written
independently of the Spark plan, over views named after the telemetry
tables. Tests run both and compare the results. A report that builds on
another one names it in braces, in the place of a table.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_names() -> list[str]:
    folder = resources.files("fleetlens.operators") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    text = (resources.files("fleetlens.operators") / "sql" / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: f"({reference_sql(other[1])})", text)
