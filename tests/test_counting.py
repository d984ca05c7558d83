"""Runoff calls, election swing, counting progress and the sheet audit, checked
against a plain Python reading of the same responses."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from test_vote_tally import WHITESPACE, as_int, decode, text_of

from escrutinio.operators import counting
from escrutinio.plans import crawl

UTC = dt.timezone.utc


def party_of(option):
    party = option.get("nagrupacionPolitica")
    if party:
        return text_of(party)
    description = text_of(option.get("descripcion"))
    return "VOTOS BLANCOS/NULOS" if description is None else description.strip(WHITESPACE)


def votes_of(value):
    return as_int(value) or 0


def latest(folder, table):
    best = {}
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        doc = decode(r["body"]) if r["status"] == 200 else None
        if isinstance(doc, dict) and doc.get("data") is not None:
            rank = (r["fetched_at"], r["response_id"])
            if r["request_key"] not in best or rank > best[r["request_key"]][0]:
                best[r["request_key"]] = (rank, doc["data"])
    return {key: data for key, (_, data) in best.items()}


def documents(folder, table):
    found = latest(folder, table).items()
    start = "raw/actas/detalle/"
    return {int(k[len(start):-5]): d for k, d in found if k.startswith(start) and isinstance(d, dict)}


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_runoff_calls(spark, folder):
    answers = latest(folder, "runoff_responses")
    counted = {i: d for i, d in documents(folder, "runoff_responses").items() if d.get("detalle")}
    listed = defaultdict(lambda: defaultdict(int))
    for key, data in answers.items():
        if not key.startswith("raw/actas/listado/"):
            continue
        district, page = key[len("raw/actas/listado/"):-5].split("_pagina_")
        first = answers.get(f"raw/actas/listado/{district}_pagina_0.json")
        if first is None or (first.get("totalPaginas") is not None and int(page) >= first["totalPaginas"]):
            continue
        for n, item in enumerate(data.get("content") or []):
            sheet = item["id"] if item.get("id") is not None else (page, n)
            listed[district][sheet] = max(listed[district][sheet], item.get("totalElectoresHabiles") or 0)
    expected = []
    for district, sheets in listed.items():
        votes = Counter()
        for sheet in sheets:
            for option in counted.get(sheet, {}).get("detalle", []):
                if option.get("nagrupacionPolitica"):
                    votes[party_of(option)] += votes_of(option.get("nvotos"))
        ranked = sorted(votes.items(), key=lambda x: (-x[1], x[0])) + [(None, 0)] * 2
        lead = ranked[0][1] - ranked[1][1]
        missing = sum(n for sheet, n in sheets.items() if sheet not in counted)
        have = sum(sheet in counted for sheet in sheets)
        expected.append((district, len(sheets), have, *ranked[0], lead, missing, lead > missing))
    assert rows(crawl.runoff_calls(spark, folder)) == sorted(expected, key=repr)


def test_runoff_swing(spark, folder):
    sheets = [d for t in ("api_responses", "runoff_responses") for d in documents(folder, t).values() if d.get("detalle")]
    tables = [{d["codigoMesa"] for d in sheets if d.get("idEleccion") == e and d.get("codigoMesa")} for e in (10, 11)]
    sums = defaultdict(lambda: [0, 0])
    for d in sheets:
        if d.get("codigoMesa") in tables[0] & tables[1] and d.get("idEleccion") in (10, 11):
            place = d.get("ubigeoNivel01")
            place = "DESCONOCIDO" if place is None else place.strip(WHITESPACE)
            for option in d["detalle"]:
                sums[place, party_of(option)][d["idEleccion"] - 10] += votes_of(option.get("nvotos"))
    expected = [(*key, a, b, b - a) for key, (a, b) in sums.items()]
    assert rows(crawl.runoff_swing(spark, folder)) == sorted(expected, key=repr)
    swapped = [(p, q, b, a, -c) for p, q, a, b, c in expected]
    assert rows(crawl.runoff_swing(spark, folder, 11, 10)) == sorted(swapped, key=repr)


def _count_time(doc):
    times = []
    for step in doc.get("lineaTiempo") or []:
        if step.get("codigoEstadoActa") == "C":
            try:
                times.append(dt.datetime.strptime(step.get("fechaRegistro") or "", "%Y-%m-%d %H:%M:%S"))
            except ValueError:
                pass
    return min(times, default=None)


def test_counting_progress(spark, folder):
    timed = [(t, d) for d in documents(folder, "api_responses").values() if (t := _count_time(d))]
    hours = sorted({t.replace(minute=0, second=0) for t, _ in timed})
    parties = {party_of(o) for _, d in timed for o in d.get("detalle") or []}
    expected = {}
    for hour in hours:
        so_far = [d for t, d in timed if t < hour + dt.timedelta(hours=1)]
        votes = Counter()
        for d in so_far:
            for o in d.get("detalle") or []:
                votes[party_of(o)] += votes_of(o.get("nvotos"))
        total = sum(votes.values())
        for party in parties:
            share = 100 * votes[party] / total if total else None
            expected[hour, party] = (len(so_far), votes[party], share)
    got = crawl.counting_progress(spark, folder).selectExpr("unix_seconds(hora) AS s", "partido", "actas", "votos", "porcentaje")
    found = {(dt.datetime.fromtimestamp(r.s, UTC).replace(tzinfo=None), r.partido): tuple(r)[2:] for r in got.collect()}
    assert found.keys() == expected.keys()
    for key, (sheets, votes, share) in expected.items():
        assert found[key][:2] == (sheets, votes)
        assert found[key][2] == pytest.approx(share)


def test_sheet_audit(spark, folder):
    expected = []
    for table in ("api_responses", "runoff_responses"):
        docs = documents(folder, table)
        copies = Counter((d.get("idEleccion"), d.get("codigoMesa")) for d in docs.values())
        for sheet, d in docs.items():
            cast, valid, voters = (d.get(k) for k in ("totalVotosEmitidos", "totalVotosValidos", "totalElectoresHabiles"))
            total = sum(o.get("nvotos") or 0 for o in d.get("detalle") or [])
            if d.get("detalle") and cast is not None and total != cast:
                expected.append((table, sheet, "suma", total, cast))
            if None not in (valid, cast) and valid > cast:
                expected.append((table, sheet, "validos", valid, cast))
            if None not in (cast, voters) and cast > voters:
                expected.append((table, sheet, "electores", cast, voters))
            key = (d.get("idEleccion"), d.get("codigoMesa"))
            if None not in key and copies[key] > 1:
                expected.append((table, sheet, "repetida", copies[key], 1))
    assert rows(crawl.sheet_audit(spark, folder)) == sorted(expected, key=repr)


def test_contradictions_of_made_up_sheets(spark):
    """Figures made up for this test."""
    option = [{"nvotos": 4}, {"nvotos": None}, {"nvotos": 3}]
    sheets = [
        (1, {"idEleccion": 10, "codigoMesa": "01", "detalle": option, "totalVotosEmitidos": 8, "totalVotosValidos": 9}),
        (2, {"idEleccion": 10, "codigoMesa": "01", "detalle": [], "totalVotosEmitidos": 8, "totalElectoresHabiles": 7}),
        (3, {"idEleccion": 10, "codigoMesa": "02", "detalle": option, "totalVotosEmitidos": 7}),
        (4, {"idEleccion": 10, "codigoMesa": None}),
        (5, {"idEleccion": 10}),
    ]
    frame = spark.createDataFrame([(i, json.dumps(d)) for i, d in sheets], "request_id bigint, text string")
    found = counting.sheet_contradictions(frame.selectExpr("request_id", "parse_json(text) AS doc"))
    assert rows(found) == [
        (1, "repetida", 2, 1),
        (1, "suma", 7, 8),
        (1, "validos", 9, 8),
        (2, "electores", 8, 7),
        (2, "repetida", 2, 1),
    ]
