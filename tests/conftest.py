"""Shared fixtures: one local Spark session, the test table folders, and table builders."""

from __future__ import annotations

import datetime as dt
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers that Spark starts need the library as well.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from citysift.session import build_session

    session = build_session(
        "local[4]",
        "citysift-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def line_rows(files: dict[str, tuple[dt.datetime, list[str]]], first_id: int = 1) -> list[tuple]:
    """Rows of a landed line table: each file's lines with byte offsets, in order."""
    rows = []
    line_id = first_id
    for name, (arrived, lines) in files.items():
        offset = 0
        for text in lines:
            rows.append((line_id, name, offset, text, arrived))
            line_id += 1
            offset += len(text.encode("utf-8")) + 1
    return rows


def write_line_table(spark, folder: str, table: str, rows: list[tuple]) -> None:
    from citysift.sources import LINE_SCHEMA

    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs a SQL restatement in DuckDB over the landed tables of a folder."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("city_file_lines", "region_file_lines", "point_samples", "word_lines", "population_summaries"):
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def normalise(rows) -> list[tuple]:
    def one(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(UTC).replace(tzinfo=None)
        return v

    return sorted((tuple(one(x) for x in r) for r in rows), key=repr)
