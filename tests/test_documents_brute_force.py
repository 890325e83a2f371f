"""Every document of the odd tables equals one built by plain Python from the same rules."""

from __future__ import annotations

import datetime as _dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from phenoweave.operators import packets
from phenoweave.sources.cdm import load_cdm

CREATED = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
EPOCH = _dt.datetime(1970, 1, 1)
NUMBER = re.compile(r"[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+|(?:[0-9]+\.[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))[ \t\n\x0b\f\r]*")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def seconds(t) -> int:
    if isinstance(t, _dt.date) and not isinstance(t, _dt.datetime):
        t = _dt.datetime(t.year, t.month, t.day)
    d = t - EPOCH
    micros = (d.days * 86400 + d.seconds) * 10**6 + d.microseconds
    return micros // 10**6 if micros >= 0 else -((-micros) // 10**6)


def instant(t) -> str:
    return (EPOCH + _dt.timedelta(seconds=seconds(t))).strftime("%Y-%m-%dT%H:%M:%SZ")


def curie(c) -> str:
    return f"{c['vocabulary_id'] or ''}:{c['concept_code'] or ''}" if c else ":"


def term(term_id, label) -> dict:
    out = {}
    if term_id:
        out["id"] = term_id
    if label:
        out["label"] = label
    return out


def number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    v = float(m.group(1))
    return None if v in (float("inf"), float("-inf")) else v


def expected_documents(folder: str) -> dict[str, dict]:
    concept = {c["concept_id"]: c for c in rows(folder, "concept")}
    persons = rows(folder, "person")
    known = {p["person_id"] for p in persons}
    visits: dict[int, list] = {}
    for v in rows(folder, "visit_occurrence"):
        visits.setdefault(v["person_id"], []).append(v["visit_start_date"])
    facts: dict[int, set] = {}
    for d in rows(folder, "death"):
        c = concept.get(d["cause_concept_id"]) if d["cause_concept_id"] is not None else None
        cid = f"{c['vocabulary_id'] or ''}:{c['concept_code']}" if c and c["concept_code"] is not None else None
        facts.setdefault(d["person_id"], set()).add((d["death_datetime"], cid, c["concept_name"] if c else None))
    entries: dict[int, list] = {}
    for m in rows(folder, "measurement"):
        number_present, text = m["value_as_number"] is not None, m["value_source_value"]
        assay = concept.get(m["measurement_concept_id"])
        unit = concept.get(m["unit_concept_id"]) if m["unit_concept_id"] is not None else None
        if not number_present and text is None:
            continue
        if assay is None or assay["concept_name"] is None:
            continue
        entry = {"assay": term(curie(assay), assay["concept_name"])}
        if number_present:
            value = number(text)
            if text is None or value is None or unit is None or unit["concept_name"] is None:
                continue
            unit_term = term(curie(unit), unit["concept_name"])
            quantity = {"unit": unit_term}
            if value != 0:
                quantity["value"] = value
            if m["range_low"] is not None or m["range_high"] is not None:
                rng = {"unit": unit_term}
                if m["range_low"]:
                    rng["low"] = m["range_low"]
                if m["range_high"]:
                    rng["high"] = m["range_high"]
                quantity["referenceRange"] = rng
            entry["value"] = {"quantity": quantity}
        else:
            coded = concept.get(m["value_as_concept_id"]) if m["value_as_concept_id"] is not None else None
            entry["value"] = {"ontologyClass": term(curie(coded), text)}
        if m["measurement_datetime"] is not None:
            entry["timeObserved"] = {"timestamp": instant(m["measurement_datetime"])}
        key = (m["measurement_datetime"] is not None, m["measurement_datetime"] or EPOCH, m["measurement_id"])
        entries.setdefault(m["person_id"], []).append((key, entry))
    meta = {
        "created": "2025-01-01T00:00:00Z",
        "createdBy": "creator",
        "resources": [
            {"id": "hp", "name": "human phenotype ontology", "url": "http://purl.obolibrary.org/obo/hp.owl",
             "version": "2018-03-08", "namespacePrefix": "HP", "iriPrefix": "hp"}
        ],
        "phenopacketSchemaVersion": "2.0",
    }
    out = {}
    for p in persons:
        pid = p["person_id"]
        subject = {"id": str(pid)}
        if p["birth_datetime"] is not None:
            subject["dateOfBirth"] = instant(p["birth_datetime"])
        if visits.get(pid):
            subject["timeAtLastEncounter"] = {"timestamp": instant(max(visits[pid]))}
        if pid in facts and pid in known:
            def order(f):
                return (f[0] is None, f[0] or EPOCH, f[1] is None, f[1] or "", f[2] is None, f[2] or "")
            t, cid, label = min(facts[pid], key=order)
            vital = {"status": "DECEASED"}
            if t is not None:
                vital["timeOfDeath"] = {"timestamp": instant(t)}
            if cid is not None and label is not None:
                vital["causeOfDeath"] = term(cid, label)
            subject["vitalStatus"] = vital
        g = p["gender_concept_id"]
        if g is not None:
            subject["sex"] = {8532: "FEMALE", 8507: "MALE"}.get(g, "OTHER_SEX")
        subject["taxonomy"] = {"id": "NCBITaxon:9606", "label": "human"}
        doc = {"id": str(pid), "subject": subject}
        if entries.get(pid):
            doc["measurements"] = [e for _, e in sorted(entries[pid], key=lambda x: x[0])]
        doc["metaData"] = meta
        out[str(pid)] = doc
    return out


def document_value(value, name: str = ""):
    """A nested column value as it reads in a document; None where a document has nothing."""
    if isinstance(value, Row):
        fields = {re.sub("_(.)", lambda m: m[1].upper(), k): document_value(v, k) for k, v in value.asDict().items()}
        return {k: v for k, v in fields.items() if v is not None}
    if isinstance(value, list):
        return [document_value(v) for v in value] or None
    if isinstance(value, _dt.datetime):  # collected in the zone of the machine
        return value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return None if value in ("", 0) or (name, value) == ("sex", "UNKNOWN_SEX") else value


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_nested_packets_equal_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    t = load_cdm(spark, path)
    packed = packets.phenopackets(t.person, t.visit_occurrence, t.death, t.concept, t.measurement, CREATED)
    got = {row.packet.id: document_value(row.packet) for row in packed.collect()}
    want = expected_documents(path)
    assert got.keys() == want.keys()
    wrong = [k for k in want if got[k] != want[k]]
    assert not wrong, (wrong[:3], got[wrong[0]], want[wrong[0]])
