"""Crawl tables checked against a plain Python reading of the responses and
against each other."""

import json

import pyarrow.parquet as pq
import pytest
from test_vote_tally import WHITESPACE, chosen, decode, text_of, url_param

from escrutinio.operators import sheets
from escrutinio.plans import crawl, votefiles
from escrutinio.sources.responses import chosen_responses


def all_responses(folder):
    rows = []
    for name in ("ubigeo_responses", "api_responses"):
        rows += pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_recover_payloads(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {}
    for r in all_responses(folder):
        doc = decode(r["body"])
        ok = doc is not None or (r["body"] is not None and _parses_to_null(r["body"]))
        expected[r["response_id"]] = ok
    got = {r.response_id: r.outcome == "ok" for r in crawl.recover_payloads(spark, folder).collect()}
    assert got == expected


def _parses_to_null(body):
    import html

    return html.unescape(body).strip() == "null"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_geography(spark, request, which):
    folder = request.getfixturevalue(which)
    best = chosen(folder)
    deps = [r for r in best.values() if r[1]["endpoint"] == "/ubigeos/departamentos"]
    expected = []
    if deps:
        _, _, data = max(deps, key=lambda x: x[0])
        expected = [(i, (text_of(e.get("ubigeo")) or "").strip(WHITESPACE), e.get("nombre")) for i, e in enumerate(data)]
    got = [(r.posicion, r.ubigeo, r.nombre) for r in crawl.read_departments(spark, folder).orderBy("posicion").collect()]
    assert got == expected
    provinces = set()
    for _, r, data in best.values():
        if r["endpoint"] == "/ubigeos/provincias":
            for e in data:
                provinces.add((url_param(r["url"], "idUbigeoDepartamento"), (text_of(e.get("ubigeo")) or "").strip(WHITESPACE), e.get("nombre")))
    got = {(r.ubigeo_departamento, r.ubigeo, r.nombre) for r in crawl.read_provinces(spark, folder).collect()}
    assert got == provinces
    table = crawl.province_table(spark, folder).collect()
    dep_codes = {code for _, code, _ in expected}
    assert {(r.ubigeo_departamento, r.ubigeo_provincia) for r in table} == {(d, p) for d, p, _ in provinces if d in dep_codes}


def test_sheet_tables_agree(spark, small):
    summary = crawl.sheet_summary(spark, small)
    votes = crawl.sheet_votes(spark, small)
    assert votes.count() == summary.agg({"cantidad_detalle_votos": "sum"}).first()[0]
    timeline = crawl.sheet_timeline(spark, small)
    assert timeline.count() == summary.agg({"cantidad_linea_tiempo": "sum"}).first()[0]
    listing = crawl.read_listing_pages(spark, small)
    with_detail = crawl.listing_with_detail(spark, small)
    assert with_detail.count() == listing.count()
    details = {r.id_acta for r in crawl.read_sheet_details(spark, small).collect()}
    for r in with_detail.collect():
        assert r.detalle == (r.id_acta in details)
        assert r.error == (r.id_acta is not None and r.id_acta not in details)
    consolidated = crawl.consolidate_listing(spark, small).collect()
    districts = {r.ubigeo_distrito for r in crawl.district_table(spark, small).collect()}
    assert {r.ubigeo_distrito for r in consolidated} == districts
    by_district = {}
    for r in listing.orderBy("pagina", "posicion").collect():
        by_district.setdefault(r.ubigeo_distrito, []).append(r.id_acta)
    for r in consolidated:
        assert list(r.ids_acta) == by_district.get(r.ubigeo_distrito, [])
        assert r.total_actas == len(r.ids_acta)


def test_resume_crawl(spark, small):
    best = chosen(small)
    pending = crawl.resume_crawl(spark, small).collect()
    assert len({r.request_key for r in pending}) == len(pending)
    for r in pending:
        assert r.request_key not in best
    listed = {r.id_acta for r in crawl.read_listing_pages(spark, small).collect() if r.id_acta is not None}
    detail_keys = {f"raw/actas/detalle/{i}.json" for i in listed}
    missing = {k for k in detail_keys if k not in best}
    assert {r.request_key for r in pending if r.kind == "detail"} == missing


def test_land_raw_appends_only_new(spark, small, tmp_path):
    target = str(tmp_path / "raw")
    first = crawl.land_raw(spark, small, target).count()
    again = crawl.land_raw(spark, small, target)
    assert again.count() == first
    assert again.select("response_id").distinct().count() == first
    assert {r.endpoint for r in again.select("endpoint").distinct().collect()} <= {
        r["endpoint"] for r in all_responses(small)
    }


def test_write_jsonl_round_trip(spark, small, tmp_path):
    rows = crawl.attach_geo_context(spark, small)
    lines = crawl.write_jsonl(spark, small, str(tmp_path / "out")).collect()
    parsed = sorted(json.dumps(json.loads(r.line), sort_keys=True, ensure_ascii=False) for r in lines)
    expected = sorted(json.dumps(r.asDict(), sort_keys=True, ensure_ascii=False) for r in rows.collect())
    assert parsed == expected
    assert all(len(json.loads(r.line)) == 24 for r in lines)


def test_election_crawl_counters(spark, small, tmp_path):
    row = crawl.election_crawl(spark, small, str(tmp_path / "run")).first()
    assert row.provincias == crawl.province_table(spark, small).count()
    assert row.distritos == crawl.district_table(spark, small).count()
    assert row.votos_detalle == crawl.sheet_votes(spark, small).count()
    assert row.actas_detalle == crawl.sheet_summary(spark, small).count()
    errors = crawl.listing_with_detail(spark, small).filter("error").count()
    assert row.errores_detalle == errors
    again = crawl.election_crawl(spark, small, str(tmp_path / "run")).first()
    assert again == row


def test_publish_shard_equals_consolidated(spark, small, tmp_path):
    published = votefiles.publish_shard(spark, small, str(tmp_path / "pub"))
    consolidated = votefiles.consolidate_votes(spark, small, str(tmp_path / "cons"))
    assert sorted(published.collect()) == sorted(consolidated.collect())


def test_merge_pairs_and_sorted_tally(spark, small):
    normalized = votefiles.normalize_votes(spark, small).collect()
    sums = {}
    for r in normalized:
        if "|" in r.nombre_departamento:
            continue
        sums[(r.nombre_departamento, r.partido)] = sums.get((r.nombre_departamento, r.partido), 0) + r.votos
    merged = {(r.nombre_departamento, r.partido): r.votos for r in votefiles.merge_tally_pairs(spark, small).collect()}
    assert merged == sums
    ordered = votefiles.sorted_tally(spark, small).orderBy("posicion").collect()
    keys = [(r.nombre_departamento, r.partido) for r in ordered]
    assert keys == sorted(keys) and [r.posicion for r in ordered] == list(range(1, len(keys) + 1))


def test_party_share(spark, small):
    rows = crawl.party_share_by_department(spark, small).collect()
    totals = {}
    for r in rows:
        totals.setdefault(r.nombre_departamento, [0.0, r.votos_departamento])
        totals[r.nombre_departamento][0] += r.share or 0.0
        assert r.votos <= r.votos_departamento
    for share, votes in totals.values():
        assert votes == 0 or abs(share - 1.0) < 1e-9


def test_participation_adds_up(spark, small):
    per = crawl.participation_by_district(spark, small)
    listed = crawl.read_listing_pages(spark, small).filter("id_acta is not null")
    summary = crawl.sheet_summary(spark, small)
    districts = crawl.district_table(spark, small).select("ubigeo_distrito")
    joined = listed.join(districts, "ubigeo_distrito").join(summary, "id_acta")
    assert per.agg({"actas": "sum"}).first()[0] == joined.count()
    expected = joined.agg({"total_asistentes": "sum"}).first()[0]
    assert per.agg({"asistentes": "sum"}).first()[0] == expected


def test_pending_details_of_districts_without_a_first_page(spark):
    """Responses made up for the test: a district without page 0, and one whose page 0 names fewer pages."""
    page = lambda key, data: (f"raw/actas/listado/{key}.json", 200, json.dumps({"data": data}))
    rows = [
        page("010101_pagina_1", {"content": [{"id": 1}, {"id": 1}, {"id": None}]}),
        page("010102_pagina_0", {"content": [{"id": 2}], "totalPaginas": 1}),
        page("010102_pagina_4", {"content": [{"id": 1}, {"id": 3}]}),
        ("raw/actas/detalle/2.json", 200, '{"data": {"id": 2}}'),
        ("raw/actas/detalle/3.json", 503, "<html>"),
    ]
    frame = spark.createDataFrame(rows, "request_key string, status int, body string").selectExpr(
        "monotonically_increasing_id() response_id", "'/actas' endpoint", "'u' url", "*", "current_timestamp() fetched_at"
    )
    found = sheets.pending_details(chosen_responses(frame), frame).select("ubigeo_distrito", "id_acta", "intentos", "ultimo_status")
    assert sorted(map(tuple, found.collect())) == [("010101", 1, 0, None), ("010102", 1, 0, None), ("010102", 3, 1, 503)]
