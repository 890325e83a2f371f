"""Read the clinical tables into their fixed, typed schemas.

Each table is selected down to the columns the converter knows and cast to a fixed type:
ids as ``bigint``, times as ``timestamp_ntz``, numbers as ``double``. Extra columns in a real
export are ignored, and because the cast is a plain projection, Catalyst still prunes unused
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from phenoweave.operators.repeats import possible_repeats

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_NUMBER = DoubleType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Column layout of each table as read; the first column is the table's key.
CDM_SCHEMAS: dict[str, StructType] = {
    "person": _schema(
        ("person_id", _ID),
        ("gender_concept_id", _ID),
        ("year_of_birth", IntegerType()),
        ("birth_datetime", _TIME),
        ("gender_source_value", _TEXT),
        ("person_source_value", _TEXT),
    ),
    "visit_occurrence": _schema(
        ("visit_occurrence_id", _ID),
        ("person_id", _ID),
        ("visit_concept_id", _ID),
        ("visit_start_date", _DATE),
        ("visit_start_datetime", _TIME),
        ("visit_end_date", _DATE),
        ("visit_type_concept_id", _ID),
    ),
    "condition_occurrence": _schema(
        ("condition_occurrence_id", _ID),
        ("person_id", _ID),
        ("condition_concept_id", _ID),
        ("condition_start_date", _DATE),
        ("condition_start_datetime", _TIME),
        ("condition_end_date", _DATE),
        ("condition_type_concept_id", _ID),
        ("visit_occurrence_id", _ID),
        ("condition_source_value", _TEXT),
    ),
    "death": _schema(
        ("person_id", _ID),
        ("death_date", _DATE),
        ("death_datetime", _TIME),
        ("death_type_concept_id", _ID),
        ("cause_concept_id", _ID),
        ("cause_source_value", _TEXT),
    ),
    "concept": _schema(
        ("concept_id", _ID),
        ("concept_name", _TEXT),
        ("domain_id", _TEXT),
        ("vocabulary_id", _TEXT),
        ("concept_class_id", _TEXT),
        ("standard_concept", _TEXT),
        ("concept_code", _TEXT),
        ("valid_start_date", _DATE),
        ("valid_end_date", _DATE),
        ("invalid_reason", _TEXT),
    ),
    "cohort": _schema(
        ("cohort_definition_id", _ID),
        ("subject_id", _ID),
        ("cohort_start_date", _DATE),
        ("cohort_end_date", _DATE),
    ),
    "measurement": _schema(
        ("measurement_id", _ID),
        ("person_id", _ID),
        ("measurement_concept_id", _ID),
        ("measurement_date", _DATE),
        ("measurement_datetime", _TIME),
        ("measurement_type_concept_id", _ID),
        ("value_as_number", _NUMBER),
        ("value_as_concept_id", _ID),
        ("unit_concept_id", _ID),
        ("range_low", _NUMBER),
        ("range_high", _NUMBER),
        ("visit_occurrence_id", _ID),
        ("measurement_source_value", _TEXT),
        ("unit_source_value", _TEXT),
        ("value_source_value", _TEXT),
    ),
}

# The six tables a document is built from (the cohort table is optional input).
CLINICAL_TABLES = ("person", "visit_occurrence", "death", "condition_occurrence", "concept", "measurement")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the fixed columns of ``table`` from ``df`` and cast each to its fixed type."""
    schema = CDM_SCHEMAS[table]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}")
    columns: list[Column] = []
    for f in schema.fields:
        source_type = df.schema[f.name].dataType
        c = F.col(f.name)
        columns.append((c if source_type == f.dataType else c.cast(f.dataType)).alias(f.name))
    return df.select(*columns)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table from files and conform it to its fixed schema."""
    return conform(spark.read.format(fmt).load(path), table)


@dataclass
class CdmTables:
    """Lazily read clinical tables under one folder, ``<root>/<table>.<fmt>``.

    Tables may also be supplied directly (``CdmTables.of(person=df, ...)``), for example from
    JDBC or from a test; supplied frames are conformed to the fixed schema as well.
    """

    spark: SparkSession | None = None
    root: str | None = None
    fmt: str = "parquet"
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, **frames: DataFrame) -> "CdmTables":
        return cls(frames={name: conform(df, name) for name, df in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.spark is None or self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            self.frames[name] = read_table(self.spark, f"{self.root}/{name}.{self.fmt}", name, self.fmt)
        return self.frames[name]

    def with_table(self, name: str, df: DataFrame) -> "CdmTables":
        """A copy in which ``name`` is replaced by ``df`` (conformed)."""
        frames = dict(self.frames)
        frames[name] = conform(df, name)
        return CdmTables(self.spark, self.root, self.fmt, frames)

    @property
    def person(self) -> DataFrame:
        return self.table("person")

    @property
    def visit_occurrence(self) -> DataFrame:
        return self.table("visit_occurrence")

    @property
    def death(self) -> DataFrame:
        return self.table("death")

    @property
    def condition_occurrence(self) -> DataFrame:
        return self.table("condition_occurrence")

    @property
    def concept(self) -> DataFrame:
        return self.table("concept")

    @property
    def measurement(self) -> DataFrame:
        return self.table("measurement")

    @property
    def cohort(self) -> DataFrame:
        return self.table("cohort")


def load_cdm(spark: SparkSession, root: str, fmt: str = "parquet") -> CdmTables:
    """Tables under ``root``, read on first use."""
    return CdmTables(spark=spark, root=root.rstrip("/"), fmt=fmt)


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: how many rows of ``df`` repeat an earlier identical row.

    Only row hashes are shuffled, and then the rows that may repeat, which are grouped on their
    exact content.
    """
    exact = possible_repeats(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return exact.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"))


def scan_report(tables: CdmTables, names: tuple[str, ...] = CLINICAL_TABLES) -> DataFrame:
    """Per table: rows read, NULL and distinct values of the key column, and repeated rows.

    Key statistics are one aggregation per table (distinct keys combine on the map side);
    repeats are counted by :func:`repeated_rows`, which shuffles row hashes, not rows.
    """
    parts = []
    for name in names:
        df = tables.table(name)
        key = df.columns[0]
        stats = df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_first"),
            F.count_distinct(F.col(key)).alias("distinct_first"),
        ).select(F.lit(name).alias("table_name"), "*", F.lit(0).cast("bigint").alias("repeated_rows"))
        repeats = repeated_rows(df).select(
            F.lit(name).alias("table_name"),
            F.lit(0).cast("bigint").alias("rows_read"),
            F.lit(0).cast("bigint").alias("null_first"),
            F.lit(0).cast("bigint").alias("distinct_first"),
            "repeated_rows",
        )
        parts.append(stats.unionByName(repeats))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows_read", "null_first", "distinct_first", "repeated_rows")]
    )


def _scan_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows_read, "
        f"count(*) FILTER (WHERE {key} IS NULL) AS null_first, count(DISTINCT {key}) AS distinct_first, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows FROM {table}"
    )


CDM_SCAN_SQL = "\nUNION ALL\n".join(_scan_sql(t, CDM_SCHEMAS[t].fields[0].name) for t in CLINICAL_TABLES)
