"""Assemble one phenopacket per person and render it as proto3-style JSON.

A document holds all of a person's kept measurements, in order of observation time (NULL
first) and then id. Each entry is rendered to JSON text on the task that reads it; what
moves to the person is pre-rendered text.

Most persons are gathered with one shuffle: their entries are collected and sorted per
person. A person with very many rows (see
:func:`phenoweave.operators.ordering.hot_groups`) must not be
sorted in one task, so their entries are gathered in two levels:

1. grouped by (person, chunk), where a chunk is one UTC day of observation time, or a block
   of ids for rows without a time; each chunk is sorted on its own task;
2. the person's chunks, each already in order, are put in chunk order and concatenated.

Chunks are contiguous in document order, so both paths give the same fully ordered list.
The hot set is found from a one-column count and written once, so Spark knows its size and
broadcasts it, to split the rows without a shuffle, if it is small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoweave.functions.json import DOCUMENT_OPTIONS, document_json, proto_message
from phenoweave.functions.times import time_element, whole_second
from phenoweave.operators.persons import person_id_text, sex_code, sex_name
from phenoweave.operators.rejects import CLASSIFIED_CTE, classify
from phenoweave.operators.ordering import hot_groups, split_hot
from phenoweave.operators.vocabulary import terms_for
from phenoweave.session import written
from phenoweave.operators.sections import (
    DEFAULT_CREATOR,
    DEFAULT_RESOURCES,
    metadata_column,
    ontology_class,
    person_facts,
    quantity,
    subject_columns,
    term,
)

_DAY_MICROS = 86_400_000_000
_UNTIMED_ID_BLOCK = 1 << 16

def chunk_key(time_col: str, id_col: str) -> tuple[Column, Column]:
    """(timed, bucket): untimed rows first in id blocks, then one bucket per UTC day."""
    timed = F.col(time_col).isNotNull()
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    bucket = F.when(timed, F.floor(micros / F.lit(_DAY_MICROS))).otherwise(
        F.floor(F.col(id_col) / F.lit(_UNTIMED_ID_BLOCK))
    )
    return timed.alias("_timed"), bucket.cast("bigint").alias("_bucket")


def _gather(
    df: DataFrame,
    hot_rows: DataFrame | None,
    payload: Column,
    group: str,
    time_col: str,
    id_col: str,
    counts: dict[str, Column],
    as_text: bool,
    render=None,
) -> DataFrame:
    """Per ``group``: ``_out`` (ordered payload list, or comma-joined text) and count sums.

    ``df`` holds ordinary groups, gathered with one shuffle; ``hot_rows`` (from
    :func:`split_hot`) holds hot groups, gathered in two levels. With ``render``, text is
    made from each payload after the shuffle (on the reduce side, whose parallelism does
    not depend on how the input files are laid out).
    """
    sums = [F.sum(k).cast("int").alias(k) for k in counts]

    # Ordinary groups: one shuffle, one sort per group.
    cold = _entries(df, payload, group, time_col, id_col, counts).groupBy(group).agg(F.array_sort(F.collect_list("_e")).alias("_items"), *sums)
    out = cold.select(group, _values(F.col("_items"), as_text, render).alias("_out"), *counts)
    if hot_rows is None:
        return out

    # Hot groups: sort per (group, day) chunk, then put the ordered chunks in order.
    chunks = _chunks(hot_rows, payload, group, time_col, id_col, counts, as_text, render)
    joined = _chunk_text() if as_text else F.flatten(_chunk_parts())
    return out.unionByName(chunks.groupBy(group).agg(joined.alias("_out"), *sums))


def _entries(df: DataFrame, payload: Column, group: str, time_col: str, id_col: str, counts: dict[str, Column]) -> DataFrame:
    """Each row's group, chunk, counts and ``_e``: the payload behind what orders it."""
    timed, bucket = chunk_key(time_col, id_col)
    entry = F.struct(F.col("_timed"), F.col(time_col).alias("t"), F.col(id_col).alias("i"), payload.alias("p"))
    return df.select(group, timed, bucket, F.when(payload.isNotNull(), entry).alias("_e"), *[c.alias(k) for k, c in counts.items()])


def _values(items: Column, as_text: bool, render=None) -> Column:
    """The payloads of ordered ``items``, as a list or comma-joined text."""
    values = F.transform(items, (lambda e: render(e["p"])) if render is not None else (lambda e: e["p"]))
    return F.when(F.size(items) > 0, F.array_join(values, ",")) if as_text else values


def _chunks(
    hot_rows: DataFrame, payload: Column, group: str, time_col: str, id_col: str, counts: dict[str, Column], as_text: bool, render=None
) -> DataFrame:
    """The ordered payloads of each chunk of a hot group (``_part``), their number and the chunk's counts."""
    keyed = _entries(hot_rows, payload, group, time_col, id_col, counts)
    sorted_items = F.array_sort(F.collect_list("_e")).alias("_items")
    chunks = keyed.groupBy(group, "_timed", "_bucket").agg(sorted_items, *[F.sum(k).alias(k) for k in counts])
    return chunks.select(group, "_timed", "_bucket", _values(F.col("_items"), as_text, render).alias("_part"), F.size("_items").alias("_size"), *counts)


def _chunk_parts() -> Column:
    """Aggregate over a group's chunks: their parts in document order."""
    part = F.struct("_timed", "_bucket", "_part")
    return F.transform(F.array_sort(F.collect_list(F.when(F.col("_size") > 0, part))), lambda c: c["_part"])


def _chunk_text() -> Column:
    """Aggregate over a group's chunks: their comma-joined text, NULL when empty."""
    return F.when(F.max("_size") > 0, F.concat_ws(",", _chunk_parts()))


def ordered_lists(
    df: DataFrame,
    payload: Column,
    name: str,
    group: str = "person_id",
    time_col: str = "measurement_datetime",
    id_col: str = "measurement_id",
    counts: dict[str, Column] | None = None,
    hot_rows: DataFrame | None = None,
) -> DataFrame:
    """Per ``group``: the non-NULL ``payload`` values in (time NULL first, time, id) order.

    ``counts`` adds per-group sums of the given 0/1 columns from the same pass;
    ``hot_rows`` holds the rows of groups to gather in two levels (see :func:`split_hot`).
    """
    out = _gather(df, hot_rows, payload, group, time_col, id_col, counts or {}, as_text=False)
    return out.withColumnRenamed("_out", name)


def ordered_text(
    df: DataFrame,
    text: Column,
    name: str,
    group: str = "person_id",
    time_col: str = "measurement_datetime",
    id_col: str = "measurement_id",
    counts: dict[str, Column] | None = None,
    hot_rows: DataFrame | None = None,
    render=None,
) -> DataFrame:
    """Like :func:`ordered_lists` for text payloads, joined with commas (NULL when empty).

    ``render`` turns each (struct) payload into text after the shuffle.
    """
    out = _gather(df, hot_rows, text, group, time_col, id_col, counts or {}, as_text=True, render=render)
    return out.withColumnRenamed("_out", name)


def classified_parts(measurement: DataFrame, concept: DataFrame, with_value_terms: bool = True, hot_persons: DataFrame | None = None):
    """Measurements of ordinary and of hot persons, each classified against one term table."""
    ids = ["measurement_concept_id", "unit_concept_id"] + (["value_as_concept_id"] if with_value_terms else [])
    terms = terms_for(concept, measurement, *ids)
    cold, hot = split_hot(measurement, hot=hot_persons)

    def classify_part(part: DataFrame) -> DataFrame:
        return classify(part, concept, with_value_terms, terms=terms)

    return classify_part(cold), (classify_part(hot) if hot is not None else None)


def collect_measurements(m: DataFrame, concept: DataFrame) -> DataFrame:
    """Per person with a kept measurement: the ordered ids of their document entries."""
    cold, hot = classified_parts(m, concept, with_value_terms=False)
    kept = F.col("reason").isNull()
    lists = ordered_lists(cold.where(kept), F.col("measurement_id"), "measurement_ids", hot_rows=hot.where(kept) if hot is not None else None)
    return lists.select("person_id", F.size("measurement_ids").cast("int").alias("n"), "measurement_ids")


def packet_entry() -> Column:
    """A Measurement message: assay, a value holding one kind, and the optional time."""
    return F.struct(
        term(F.col("assay_id"), F.col("assay_label")).alias("assay"),
        F.struct(quantity().alias("quantity"), ontology_class().alias("ontology_class")).alias("value"),
        time_element(F.col("measurement_datetime")).alias("time_observed"),
    )


def attach_sections(persons: DataFrame, sections: dict[str, DataFrame] | None) -> DataFrame:
    """``persons`` with one column per optional section; ``sections`` maps names to caller tables.

    Each table has ``person_id`` and a list of entries under the section's name, for a person once at most.
    """
    sections = sections or {}
    unknown = set(sections) - set(OPTIONAL_SECTIONS)
    if unknown:
        raise ValueError(f"unknown packet sections {sorted(unknown)}")
    for name in OPTIONAL_SECTIONS:
        if name in sections:
            persons = persons.join(sections[name].select("person_id", name), "person_id", "left")
    return persons


def _rendered(frame: DataFrame, *fields: Column) -> Column:
    """``fields`` of ``frame`` as one JSON object."""
    message = F.struct(*fields)
    return document_json(message, frame.select(message.alias("m")).schema["m"].dataType)


def document_table(
    person: DataFrame,
    visits: DataFrame,
    death: DataFrame,
    concept: DataFrame,
    measurement: DataFrame,
    created: _dt.datetime,
    created_by: str = DEFAULT_CREATOR,
    resources=DEFAULT_RESOURCES,
    sections: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per person: summary columns and the rendered document.

    Measurements are classified once; a single two-level pass yields each person's ordered
    entry text and their kept and rejected counts. ``sections`` are as in :func:`attach_sections`;
    a person without entries has no such section.
    """
    hot_persons = hot_groups(measurement.select("person_id"))
    classified, hot = classified_parts(measurement, concept, hot_persons=hot_persons)
    is_kept = F.col("reason").isNull()
    entry_type = classified.select(packet_entry().alias("e")).schema["e"].dataType
    payload = F.when(is_kept, proto_message(packet_entry(), entry_type))
    render = lambda entry: F.to_json(entry, DOCUMENT_OPTIONS)
    counts = {"n_measurements": F.when(is_kept, 1).otherwise(0), "_n_rejected_measurements": F.when(is_kept, 0).otherwise(1)}

    persons = attach_sections(person_facts(person, visits, death, concept), sections)
    supplied = [F.col(name) for name in OPTIONAL_SECTIONS if name in (sections or {})]
    subject = F.struct(*subject_columns()).alias("subject")
    unlabelled = (F.col("cause_of_death_id").isNotNull() & F.col("cause_of_death_label").isNull()).cast("int")
    code = sex_code(F.col("gender_concept_id"))
    persons = persons.select(
        "person_id",
        person_id_text(F.col("person_id")).alias("id"),
        F.when(code != 0, sex_name(code)).alias("sex"),
        whole_second(F.col("birth_datetime")).alias("date_of_birth"),
        F.when(F.col("n_facts").isNotNull(), F.lit("DECEASED")).alias("vital_status"),
        F.coalesce(unlabelled, F.lit(0)).alias("_n_unlabelled"),
        _rendered(persons, person_id_text(F.col("person_id")).alias("id"), subject).alias("_head"),
        _rendered(persons, *supplied, metadata_column(created, created_by, resources).alias("meta_data")).alias("_tail"),
    )
    ordinary = persons if hot is None else persons.join(hot_persons, "person_id", "left_anti")
    texts = ordered_text(classified, payload, "_entries", render=render, counts=counts)
    joined = ordinary.join(texts, "person_id", "left")
    docs = joined.select(*_document_columns(F.col("_entries"), F.col("n_measurements"), F.col("_n_rejected_measurements"), F.col))
    if hot is None:
        return docs

    # The text of a long history is made by the last step, so that no join or shuffle has to hold it.
    chunks = _chunks(hot, payload, "person_id", "measurement_datetime", "measurement_id", counts, as_text=True, render=render)
    busy = written(persons.join(hot_persons, "person_id", "left_semi").withColumn("_row", F.monotonically_increasing_id()))
    columns = _document_columns(_chunk_text(), F.sum("n_measurements"), F.sum("_n_rejected_measurements"), F.first)
    long_docs = chunks.join(busy, "person_id").groupBy("_row").agg(*columns).drop("_row")
    return docs.unionByName(long_docs)


def _document_columns(entries: Column, n_kept: Column, n_rejected: Column, own) -> list[Column]:
    """The document table's columns; ``own`` gives a column of the person by name."""
    document = F.concat(
        F.substring(own("_head"), F.lit(1), F.length(own("_head")) - 1),
        F.coalesce(F.concat(F.lit(',"measurements":['), entries, F.lit("]")), F.lit("")),
        F.lit(","),
        F.substring(own("_tail"), F.lit(2), F.length(own("_tail"))),
    )
    return [
        *(own(name).alias(name) for name in ("person_id", "id", "sex", "date_of_birth", "vital_status")),
        F.coalesce(n_kept, F.lit(0)).cast("int").alias("n_measurements"),
        (F.coalesce(n_rejected, F.lit(0)) + own("_n_unlabelled")).cast("int").alias("n_rejected"),
        document.alias("document"),
    ]


def phenopackets(
    person: DataFrame,
    visits: DataFrame,
    death: DataFrame,
    concept: DataFrame,
    measurement: DataFrame,
    created: _dt.datetime,
    created_by: str = DEFAULT_CREATOR,
    sections: dict[str, DataFrame] | None = None,
    resources=DEFAULT_RESOURCES,
) -> DataFrame:
    """The whole conversion as a table: ``person_id`` and one nested ``packet`` struct."""
    classified, hot = classified_parts(measurement, concept)
    lists = ordered_lists(classified, F.when(F.col("reason").isNull(), packet_entry()), "measurements", hot_rows=hot)
    facts = person_facts(person, visits, death, concept)
    return packet_assembly(
        facts.select("person_id", F.struct(*subject_columns()).alias("subject")),
        lists,
        metadata_column(created, created_by, resources),
        sections,
    )


OPTIONAL_SECTIONS = ("phenotypic_features", "biosamples", "interpretations", "diseases", "medical_actions", "files")
ABSENT_SECTION_TYPE = "array<string>"


def packet_assembly(
    subjects_df: DataFrame,
    measurement_lists: DataFrame,
    meta: Column,
    sections: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Combine id, subject, measurements, metadata and optional caller sections per person.

    ``subjects_df`` has ``person_id, subject``; ``measurement_lists`` has ``person_id,
    measurements``; each optional section is a caller table ``(person_id, <name>)`` with at
    most one row per person. Each is left-joined on ``person_id``.
    """
    sections = sections or {}
    out = attach_sections(subjects_df.join(measurement_lists, "person_id", "left"), sections)

    def section(name: str) -> Column:
        # An absent section is a typed NULL, so the packet table can be written as Parquet.
        return F.col(name) if name in sections else F.lit(None).cast(ABSENT_SECTION_TYPE).alias(name)

    fields = [person_id_text(F.col("person_id")).alias("id"), F.col("subject"), section("phenotypic_features")]
    fields.append(F.col("measurements"))
    fields.extend(section(name) for name in OPTIONAL_SECTIONS[1:])
    fields.append(meta.alias("meta_data"))
    n_sections = sum((F.col(n).isNotNull().cast("int") for n in sections), F.lit(0))
    return out.select("person_id", F.struct(*fields).alias("packet"), n_sections.cast("int").alias("n_sections"))


COLLECT_MEASUREMENTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT person_id, CAST(count(*) AS INTEGER) AS n,
       list(measurement_id ORDER BY measurement_datetime ASC NULLS FIRST, measurement_id ASC) AS measurement_ids
FROM classified WHERE reason IS NULL GROUP BY person_id
"""
