"""Structured Streaming versions of the measurement and visit jobs.

Sources are folders of Parquet files read as streams with the fixed schemas; the vocabulary
is a static table. Every job checkpoints its progress in a caller-given folder, so a job
stopped at any point resumes where it left off.

Exactly-once output comes from one of two patterns:

* the built-in file sink, whose commit log never repeats a batch (rejected rows);
* ``foreachBatch`` writing each micro-batch into its own ``batch_id=N`` partition with
  dynamic partition overwrite: a batch replayed after a failure replaces its own earlier
  attempt, so the sink never holds it twice (document entries, running counts).

Running aggregates keep per-key state in Spark's state store and emit changed keys in
``update`` mode; each emission is a complete value for its key. Emissions are logged per
batch, and every few batches the stream writes a snapshot of the current values; the
current table is the newest snapshot upserted with the later emissions, by key (see
:func:`current_state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phenoweave.operators.ordering import running_max_before
from phenoweave.operators.rejects import classify, measurement_rejections
from phenoweave.operators.sections import entry_columns
from phenoweave.operators.vocabulary import concept_terms
from phenoweave.sources.cdm import CDM_SCHEMAS

ENTRY_COLUMNS = ("measurement_id", "person_id", "assay", "quantity", "ontology_class", "time_observed")


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files of one clinical table, read as a stream in file order."""
    return (
        spark.readStream.schema(CDM_SCHEMAS[table])
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .parquet(folder)
    )


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ----------------------------------------------------------------------------------------
# Document entries and rejected rows


def start_measurement_packets(
    measurements: DataFrame,
    concept: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Convert streamed measurements into document entries (``entries/``) and rejected rows
    (``rejected_rows/``), one idempotent partition per micro-batch."""
    out = output_dir.rstrip("/")

    def convert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for its terms, its entries and its rejected rows
        c = classify(batch, concept)
        _write_batch(c.where(F.col("reason").isNull()).select(*entry_columns()), f"{out}/entries", batch_id)
        _write_batch(measurement_rejections(c), f"{out}/rejected_rows", batch_id)
        batch.unpersist()

    return _start(measurements.writeStream.foreachBatch(convert), checkpoint_dir, available_now)


def read_measurement_packets(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/entries").select(*ENTRY_COLUMNS)


def start_rejected_measurements(
    measurements: DataFrame,
    concept: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Classify streamed measurements against the static vocabulary and append the unusable
    ones to a rejected-rows table through the exactly-once file sink."""
    c = classify(measurements, concept, with_value_terms=False, terms=concept_terms(concept))
    writer = measurement_rejections(c).writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now)


def read_rejected_measurements(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select("person_id", "source_table", "measurement_id", "reason")


# ----------------------------------------------------------------------------------------
# Running per-person state


def latest_per_key(log: DataFrame, key: str, value_columns: list[str]) -> DataFrame:
    """The latest emitted value of each key in an update log partitioned by ``batch_id``."""
    latest = F.max_by(F.struct(*value_columns), F.col("batch_id"))
    return log.groupBy(key).agg(latest.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_columns])


def current_state(spark: SparkSession, output_dir: str, key: str, value_columns: list[str], upto: int | None = None) -> DataFrame:
    """The current value per key: the newest snapshot plus the updates logged after it.

    Snapshots (``base/upto=N``) are written every few batches by the stream itself, so a
    read costs the size of the state plus recent updates, not the whole update history.
    """
    out = output_dir.rstrip("/")
    log = spark.read.parquet(f"{out}/log")
    base = spark.read.parquet(f"{out}/base")
    if upto is not None:
        log = log.where(F.col("batch_id") <= F.lit(int(upto)))
        base = base.where(F.col("upto") <= F.lit(int(upto)))
    newest = base.agg(F.max("upto")).first()[0]
    newest = -1 if newest is None else int(newest)
    snapshot = base.where(F.col("upto") == F.lit(newest)).where(F.col(key).isNotNull())
    rows = snapshot.select(key, *value_columns, F.col("upto").alias("batch_id")).unionByName(
        log.where(F.col("batch_id") > F.lit(newest)).select(key, *value_columns, "batch_id")
    )
    return latest_per_key(rows, key, value_columns)


def _upserting(output_dir: str, key: str, value_columns: list[str], snapshot_every: int):
    """A ``foreachBatch`` function logging each batch's updated keys, with periodic snapshots."""
    out = output_dir.rstrip("/")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(key, *value_columns), f"{out}/log", batch_id)
        if snapshot_every > 0 and batch_id % snapshot_every == snapshot_every - 1:
            snap = current_state(batch.sparkSession, out, key, value_columns, upto=batch_id)
            (
                snap.withColumn("upto", F.lit(int(batch_id)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("upto")
                .parquet(f"{out}/base")
            )

    return upsert


LAST_ENCOUNTER_COLUMNS = ["time_at_last_encounter", "n_visits"]
COUNT_COLUMNS = ["n_kept", "n_rejected"]


def start_last_encounter(
    visits: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True, snapshot_every: int = 20
) -> StreamingQuery:
    """Keep each person's latest visit date and visit count current as visits stream in.

    The state store holds one (max date, count) per person; a late, older visit can only
    add to the count, never lower the date.
    """
    state = visits.groupBy("person_id").agg(
        F.max("visit_start_date").alias("time_at_last_encounter"), F.count(F.lit(1)).alias("n_visits")
    )
    seed = state.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("person_id"),
        F.lit(None).cast("date").alias("time_at_last_encounter"),
        F.lit(None).cast("bigint").alias("n_visits"),
    )
    _write_seed(seed, output_dir)
    upsert = _upserting(output_dir, "person_id", LAST_ENCOUNTER_COLUMNS, snapshot_every)
    return _start(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir, available_now)


def read_last_encounter(spark: SparkSession, output_dir: str) -> DataFrame:
    return current_state(spark, output_dir, "person_id", LAST_ENCOUNTER_COLUMNS)


def start_person_measurement_counts(
    measurements: DataFrame,
    concept: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    snapshot_every: int = 20,
) -> StreamingQuery:
    """Running kept and rejected measurement counts per person."""
    c = classify(measurements, concept, with_value_terms=False, terms=concept_terms(concept))
    state = c.groupBy("person_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_kept"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
    )
    seed = state.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("person_id"), F.lit(None).cast("bigint").alias("n_kept"), F.lit(None).cast("bigint").alias("n_rejected")
    )
    _write_seed(seed, output_dir)
    upsert = _upserting(output_dir, "person_id", COUNT_COLUMNS, snapshot_every)
    return _start(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir, available_now)


def read_person_measurement_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return current_state(spark, output_dir, "person_id", COUNT_COLUMNS)


CONTRADICTED_DEATH_COLUMNS = ["n_deaths", "n_events"]


def start_contradicted_deaths(
    deaths: DataFrame,
    visits: DataFrame,
    measurements: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    snapshot_every: int = 20,
) -> StreamingQuery:
    """Follow deaths, visits and measurements together, to flag persons seen after their death.

    The state counts recorded deaths and later signs of life per person and day. No row can
    therefore come too late, an earlier death moves the day from which events count, and the state of a person
    is bounded by the days on record.
    """
    died = lambda day: F.struct("person_id", F.col(day).alias("day")).alias("person_day")
    death = deaths.select(died("death_date"), F.lit(1).alias("death"), F.lit(0).alias("event"))
    seen = [
        rows.select(died(day), F.lit(0).alias("death"), F.lit(1).alias("event"))
        for rows, day in ((visits, "visit_start_date"), (measurements, "measurement_date"))
    ]
    rows = death.union(seen[0]).union(seen[1]).where("person_day.person_id is not null and person_day.day is not null")
    state = rows.groupBy("person_day").agg(F.sum("death").alias("n_deaths"), F.sum("event").alias("n_events"))
    seed = state.sparkSession.range(1).select(
        F.lit(None).cast("struct<person_id:bigint,day:date>").alias("person_day"),
        F.lit(None).cast("bigint").alias("n_deaths"),
        F.lit(None).cast("bigint").alias("n_events"),
    )
    _write_seed(seed, output_dir)
    upsert = _upserting(output_dir, "person_day", CONTRADICTED_DEATH_COLUMNS, snapshot_every)
    return _start(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir, available_now)


def read_contradicted_deaths(spark: SparkSession, output_dir: str) -> DataFrame:
    """``person_id``, ``death_day``, ``last_event_date`` and ``n_events`` of persons seen after their earliest recorded death."""
    days = current_state(spark, output_dir, "person_day", CONTRADICTED_DEATH_COLUMNS).select("person_day.*", "n_deaths", "n_events")
    death = days.where("n_deaths > 0").groupBy("person_id").agg(F.min("day").alias("death_day"))
    later = days.where("n_events > 0").join(death, "person_id").where("day > death_day")
    return later.groupBy("person_id", "death_day").agg(F.max("day").alias("last_event_date"), F.sum("n_events").alias("n_events"))


def _write_seed(seed: DataFrame, output_dir: str) -> None:
    """An empty snapshot (one all-NULL row, ignored by readers) before batch 0, so readers
    always find one; rewriting it on a restart touches only its own partition."""
    (
        seed.withColumn("upto", F.lit(-1))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(f"{output_dir.rstrip('/')}/base")
    )


# ----------------------------------------------------------------------------------------
# Daily counts per assay within a lateness allowance


def start_assay_daily_counts(
    measurements: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Count measurements per assay and UTC day of observation, dropping late rows.

    Rows arrive in ``measurement_id`` order. A row is late when its time is more than
    ``lateness`` before the greatest time among all rows that arrived before it; late rows
    are counted in ``late_rows/`` instead. Spark's watermark advances only between
    micro-batches, so it would admit late rows that share a batch with newer ones; the
    allowance is therefore applied row by row: the greatest time seen in earlier batches is
    carried in a one-row-per-batch state table (``high_water/``), and within a batch a
    blocked running maximum (see :mod:`phenoweave.operators.ordering`) covers earlier rows.
    Counts go to ``counts/`` per batch, in one-day event-time windows.
    """
    out = output_dir.rstrip("/")
    allowance = F.expr(f"INTERVAL {lateness}")

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.where(F.col("measurement_datetime").isNotNull()).select(
            "measurement_id", "measurement_concept_id", "measurement_datetime"
        )
        # Every batch records the greatest time seen so far, so only the previous batch's
        # partition is read (the seed stands before batch 0).
        seen = spark.read.parquet(f"{out}/high_water").where(F.col("batch_id") == F.lit(int(batch_id) - 1))
        carried = seen.agg(F.max("high_water")).scalar()
        ranked = running_max_before(timed, "measurement_id", "measurement_datetime", "_before")
        before = F.greatest(F.col("_before"), carried)
        judged = ranked.withColumn("_late", F.coalesce(F.col("measurement_datetime") < before - allowance, F.lit(False)))
        judged = judged.persist()
        try:
            day = F.to_date(F.window(F.col("measurement_datetime").cast("timestamp"), "1 day").start)
            counts = (
                judged.where(~F.col("_late"))
                .groupBy("measurement_concept_id", day.alias("day"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
            )
            _write_batch(counts, f"{out}/counts", batch_id)
            late = judged.where(F.col("_late")).agg(F.count(F.lit(1)).alias("n_late"))
            _write_batch(late, f"{out}/late_rows", batch_id)
            high = judged.agg(F.max("measurement_datetime").alias("_m")).select(
                F.greatest(F.col("_m"), carried).alias("high_water")
            )
            _write_batch(high, f"{out}/high_water", batch_id)
        finally:
            judged.unpersist()

    # Seed the state with an empty high-water mark before batch 0; rewriting it on a restart
    # touches only its own partition.
    seed = measurements.sparkSession.range(1).select(F.lit(None).cast("timestamp_ntz").alias("high_water"))
    _write_batch(seed, f"{out}/high_water", -1)
    return _start(measurements.writeStream.foreachBatch(count), checkpoint_dir, available_now)


def read_assay_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{output_dir.rstrip('/')}/counts")
    return counts.groupBy("measurement_concept_id", "day").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def read_late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    late = spark.read.parquet(f"{output_dir.rstrip('/')}/late_rows")
    return late.agg(F.sum("n_late").cast("bigint").alias("n_late"))


def daily_counts_batch(m: DataFrame, lateness: str = "2 days") -> DataFrame:
    """The same counts computed over a whole table at once, for checking the stream."""
    timed = m.where(F.col("measurement_datetime").isNotNull()).select(
        "measurement_id", "measurement_concept_id", "measurement_datetime"
    )
    ranked = running_max_before(timed, "measurement_id", "measurement_datetime", "_before")
    ok = ranked.where(~F.coalesce(F.col("measurement_datetime") < F.col("_before") - F.expr(f"INTERVAL {lateness}"), F.lit(False)))
    return ok.groupBy("measurement_concept_id", F.to_date("measurement_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )

