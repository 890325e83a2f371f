"""Building small clinical tables in tests, and comparing frames with reference SQL."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from phenoweave.sources.cdm import CDM_SCHEMAS, CdmTables

TABLES = ("person", "visit_occurrence", "death", "condition_occurrence", "concept", "cohort", "measurement")


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table of ``name`` with the fixed schema; columns a row leaves out are NULL."""
    schema = CDM_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> CdmTables:
    frames = {name: table(spark, name, rows.get(name, [])) for name in TABLES}
    return CdmTables.of(**frames)


def ts(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text)


def day(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (bool, int, str)):
        return v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    columns, expected = sql_rows(duck(folder), sql)
    assert list(df.columns) == list(columns)
    got = spark_rows(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
