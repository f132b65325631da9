import os
from pathlib import Path

import pytest

from tests.samples import generate_edge_case_tables, create_df, write_tables
from wardbook.operators import joins, skew
from wardbook.schemas import RAW_LISTINGS_SCHEMA
from wardbook.session import build_session
from wardbook.sources.folders import Folder
from wardbook.sources.tables import ParquetTable


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "wardbook-tests",
        {
            # Allow two attempts per task so tests can exercise task retries.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Share the codegen cache across sessions, since the suite runs thousands of small queries.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one far from UTC with a DST change in the data's range.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["supplied", "awkward", "empty"])
def any_data(request) -> str:
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def stored(spark, folder):
    """Return a factory that writes rows to a Parquet table in the test's temporary directory."""

    def create_table(
        name: str, schema, rows, day_column: str | None = None
    ) -> ParquetTable:
        table = ParquetTable(folder / name, schema, day_column)
        table.append(create_df(spark, schema, list(rows)))
        return table

    return create_table


@pytest.fixture
def raw_table(stored):
    return lambda *rows: stored("raw", RAW_LISTINGS_SCHEMA, rows, "list_time")


@pytest.fixture
def at_scale(monkeypatch) -> None:
    """Force large-scale code paths on small inputs: treat keys as skewed and lookup tables as too big to broadcast."""
    monkeypatch.setattr(skew, "SAMPLING_STEP", 1)
    monkeypatch.setattr(skew, "LEAST_HEAVY_ROWS", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
