"""Properties every conversion must keep, checked on the odd tables and on built rows."""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phenoweave.functions.numbers import parse_number
from phenoweave.operators import ordering, packets
from phenoweave.operators.rejects import classify
from phenoweave.sources.cdm import load_cdm
from tests.helpers import tables

CREATED = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return load_cdm(spark, f"{data_dir}/odd")


@pytest.mark.parametrize("min_rows", [None, 0, 20])
def test_document_order_matches_full_sort(spark, odd, min_rows):
    """Gathering in one level, in two levels, or mixed equals sorting each person's rows."""
    c = classify(odd.measurement, odd.concept).where(F.col("reason").isNull())
    cold, hot = c, None
    if min_rows is not None:
        cold, hot = ordering.split_hot(c, hot=ordering.hot_groups(odd.measurement.select("person_id"), min_rows=min_rows))
        assert hot is not None
    lists = {r.person_id: list(r.ids) for r in packets.ordered_lists(cold, F.col("measurement_id"), "ids", hot_rows=hot).collect()}
    text = {
        r.person_id: r.ids
        for r in packets.ordered_text(cold, F.col("measurement_id").cast("string"), "ids", hot_rows=hot).collect()
    }
    rows = c.select("person_id", "measurement_datetime", "measurement_id").collect()
    expected: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.measurement_datetime is not None, r.measurement_datetime or _dt.datetime.min, r.measurement_id)):
        expected.setdefault(r.person_id, []).append(r.measurement_id)
    assert lists == expected
    assert text == {k: ",".join(str(i) for i in v) for k, v in expected.items()}


def test_running_max_and_position_match_brute_force(spark):
    # Invented arrival order: ids with shuffled times, some missing.
    rows = [(i, None if i % 7 == 0 else _dt.datetime(2020, 1, 1) + _dt.timedelta(hours=(i * 37) % 101)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz")
    got = {r.id: r.before for r in ordering.running_max_before(df, "id", "t", "before", n_blocks=6).collect()}
    best = None
    for i, t in rows:
        assert got[i] == best
        if t is not None:
            best = t if best is None else max(best, t)
    pos = {r.id: r.position for r in ordering.global_position(df, "id", "position", n_blocks=6).collect()}
    assert pos == {i: k + 1 for k, (i, _) in enumerate(rows)}


NUMBER_CASES = {
    " -1.5e2 ": -150.0,
    "1e3": None,
    "<5": None,
    "NaN": None,
    "1,5": None,
    "١٢": None,
    "": None,
    "1.0e999": None,
    "7.": 7.0,
    "+.5": 0.5,
    "++3": None,
    "0": 0.0,
    "0.0": 0.0,
    ">1000": None,
    "12": 12.0,
    "  3.25  ": 3.25,
    ".": None,
    "1.5E+2": 150.0,
}


def test_number_parsing_examples(spark):
    df = spark.createDataFrame([(k,) for k in NUMBER_CASES], "t string")
    got = {r.t: r.v for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    assert got == NUMBER_CASES


def _python_number(text: str):
    """Brute-force reading of the rule: an optional sign, then digits, or a decimal with a
    point and digits on at least one side, optionally followed by an exponent."""
    s = text.strip(" \t\n\r\f\v")
    body = s[1:] if s[:1] in ("+", "-") else s

    def digits(part: str) -> bool:
        return part.isascii() and part.isdigit()

    if digits(body):
        return float(s)
    cut = next((i for i, ch in enumerate(body) if ch in "eE"), None)
    mantissa, exponent = (body, None) if cut is None else (body[:cut], body[cut + 1 :])
    if mantissa.count(".") != 1:
        return None
    whole, frac = mantissa.split(".")
    if not (whole or frac) or (whole and not digits(whole)) or (frac and not digits(frac)):
        return None
    if exponent is not None:
        e = exponent[1:] if exponent[:1] in ("+", "-") else exponent
        if not digits(e):
            return None
    value = float(s)
    return None if value in (float("inf"), float("-inf")) else value


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE ,x", max_size=8), min_size=1, max_size=40))
def test_number_parsing_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    assert got == {t: _python_number(t) for t in texts}


def test_packet_assembly_with_caller_sections(spark, scratch):
    # Invented sections supplied by a caller for two of three persons.
    t = tables(
        spark,
        person=[dict(person_id=1), dict(person_id=2), dict(person_id=3)],
        concept=[dict(concept_id=10, vocabulary_id="LOINC", concept_code="1-1", concept_name="Test")],
        measurement=[dict(measurement_id=1, person_id=1, measurement_concept_id=10, value_source_value="pos")],
    )
    features = spark.createDataFrame(
        [(1, [("HP:0001250", "Seizure")]), (2, [("HP:0002315", "Headache")])],
        "person_id long, phenotypic_features array<struct<id:string,label:string>>",
    )
    diseases = spark.createDataFrame([(2, ["MONDO:0005027"])], "person_id long, diseases array<string>")
    packed = packets.phenopackets(
        t.person, t.visit_occurrence, t.death, t.concept, t.measurement, CREATED,
        sections={"phenotypic_features": features, "diseases": diseases},
    )
    rows = {r.person_id: r for r in packed.collect()}
    assert {k: r.n_sections for k, r in rows.items()} == {1: 1, 2: 2, 3: 0}
    assert rows[2].packet.diseases == ["MONDO:0005027"]
    assert len(rows[1].packet.measurements) == 1 and rows[3].packet.measurements is None
    plain = packets.phenopackets(t.person, t.visit_occurrence, t.death, t.concept, t.measurement, CREATED)
    plain.write.parquet(f"{scratch}/packets")
    assert spark.read.parquet(f"{scratch}/packets").count() == 3


def test_hot_groups_are_numbered_and_collected_exactly(spark, data_dir, monkeypatch):
    """With thresholds low enough that big groups count as hot, results do not change."""
    from phenoweave.operators import measurements
    from phenoweave.plans import quality
    from tests.helpers import assert_matches_sql

    path = f"{data_dir}/odd"
    odd = load_cdm(spark, path)
    monkeypatch.setattr(ordering, "HOT_MIN_ROWS", 3)
    assert not ordering.hot_groups(odd.measurement.select("person_id")).isEmpty()
    assert_matches_sql(measurements.measurement_row_number(odd.measurement), path, measurements.MEASUREMENT_ROW_NUMBER_SQL)
    assert_matches_sql(quality.duplicate_measurement_resends(odd.measurement), path, quality.DUPLICATE_MEASUREMENT_RESENDS_SQL)
    assert_matches_sql(measurements.measurements(odd.measurement, odd.concept), path, measurements.MEASUREMENTS_SQL)


def test_own_size_makes_a_group_hot(spark):
    """A group is split the same way in a small table and in one that holds much more besides."""
    big = spark.range(50).select(F.lit(1).cast("long").alias("person_id"))
    others = spark.range(100, 20_000).select(F.col("id").alias("person_id"))
    for rows in (big, big.union(others)):
        assert [r.person_id for r in ordering.hot_groups(rows, min_rows=40).collect()] == [1]


def test_lookups_leave_measurements_where_they_are(spark, odd):
    """A vocabulary above the broadcast limit does not make the measurements move."""
    from phenoweave.operators.measurements import assay_lookup

    filler = spark.range(10**6, 10**6 + 50_000).select(F.col("id").alias("concept_id"), F.sha2(F.col("id").cast("string"), 256).alias("concept_name"))
    concept = odd.concept.unionByName(filler, allowMissingColumns=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        plan = assay_lookup(odd.measurement, concept)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_date_outside_a_valid_visit_is_not_within_it(spark):
    from phenoweave.plans.quality import visit_link_check

    m = spark.sql(
        "select id as measurement_id, 1L as person_id, 7L as visit_occurrence_id, date_add(date'2020-01-01', int(id)) as measurement_date from range(3)"
    )
    visits = spark.sql(
        "select 7L as visit_occurrence_id, 1L as person_id, date'2020-01-01' as visit_start_date, date'2020-01-02' as visit_end_date"
    )
    found = {r.measurement_id: (r.link, r.within_visit) for r in visit_link_check(m, visits).collect()}
    assert found == {0: ("valid", True), 1: ("valid", True), 2: ("valid", None)}
