"""Session requirements shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_UTC_NAMES = {"UTC", "Etc/UTC", "Z", "GMT", "Etc/GMT", "+00:00", "UTC+00:00", "GMT+00:00"}


def require_utc(spark: SparkSession) -> None:
    """Raise unless the session time zone is UTC.

    Clinical times are stored without a zone and every document time is written with a ``Z``
    suffix, so they must be read as UTC. Any other session zone would shift instants (and
    break truncation in daylight-saving gaps), so the jobs refuse to run rather than guess.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in _UTC_NAMES:
        raise ValueError(
            f"spark.sql.session.timeZone is {zone!r}; set it to 'UTC' before converting clinical times"
        )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raise if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def written(rows: DataFrame) -> DataFrame:
    """``rows`` written once under :func:`checkpoint_root` and read back.

    Spark then knows their true size, so a join with them is broadcast only if they are small.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/written-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_long_texts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table whose texts may be hundreds of MB long.

    Its rows are read one by one: the usual batches hold the texts of thousands of rows, and a long one twice.
    Only this table is read so: it belongs to a session of its own, and ``spark`` keeps its settings.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    own.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    return own.read.schema(schema).parquet(path)
