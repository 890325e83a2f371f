"""Read the clinical tables from a relational database in parallel slices.

Spark's JDBC source splits a read into ``num_partitions`` range queries on a numeric column.
Slicing on ``person_id`` gives every executor a disjoint set of persons; the cohort filter is
a plain ``where`` on the same column, which Spark pushes into each slice's ``WHERE`` clause,
so only the chosen persons' rows leave the database. Credentials travel only in the
connection properties and are never logged or formatted into query text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoweave.sources.cdm import CLINICAL_TABLES, CdmTables, conform

# Column each table is sliced on; the vocabulary has no person column.
SLICE_COLUMNS = {
    "person": "person_id",
    "visit_occurrence": "person_id",
    "death": "person_id",
    "condition_occurrence": "person_id",
    "measurement": "person_id",
    "concept": "concept_id",
    "cohort": "subject_id",
}


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed inside the database."""
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, bounds_query, properties=properties).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    *,
    schema: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    person_ids: Iterable[int] | None = None,
) -> DataFrame:
    """One clinical table read in ``num_partitions`` slices of its person (or concept) id.

    ``person_ids`` restricts person-keyed tables to a cohort; the ``isin`` filter reaches
    the database. Ids are passed as values, never pasted into SQL text.
    """
    qualified = f"{schema}.{table}" if schema else table
    column = SLICE_COLUMNS[table]
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, qualified, column, properties)
    df = spark.read.jdbc(
        url,
        qualified,
        column=column,
        lowerBound=lo,
        upperBound=max(hi, lo + 1),
        numPartitions=max(1, num_partitions),
        properties=properties,
    )
    df = df.toDF(*[c.lower() for c in df.columns])
    df = conform(df, table)
    if person_ids is not None and column != "concept_id":
        df = df.where(F.col(column).isin([int(i) for i in person_ids]))
    return df


def read_cdm_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict,
    *,
    schema: str | None = None,
    num_partitions: int = 8,
    person_ids: Iterable[int] | None = None,
    tables: tuple[str, ...] = CLINICAL_TABLES,
) -> CdmTables:
    """All clinical tables from one database, each sliced on its id column."""
    ids = None if person_ids is None else [int(i) for i in person_ids]
    frames = {
        name: read_jdbc_table(
            spark, url, name, properties, schema=schema, num_partitions=num_partitions, person_ids=ids
        )
        for name in tables
    }
    return CdmTables(frames=frames)
