"""Each report with reference SQL returns the same rows in Spark and DuckDB,
on the regular tables and on the tables with nulls and repeated rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from fleetlens import batch
from fleetlens.operators.reference import reference_names, reference_sql
from fleetlens.sources.schemas import OPTIONAL_TABLES, TABLES
from tests.compare import assert_same, duck_rows, register_tables, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, name, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    register_tables(con, root, [*TABLES, *OPTIONAL_TABLES])
    expected, cols = duck_rows(con, reference_sql(name))
    df = getattr(batch, name)(spark, root)
    assert df.columns == cols, f"{df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) > 0 or len(expected) == 0
    assert_same(got, expected, cols, name)
