"""The flagship tally checked against a plain Python reading of the same
responses: decode bodies, keep the latest usable response per request, build
the geography and the listings, stamp each ballot option with its listing
district and sum votes by department and party."""

import html
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from escrutinio.functions.text import WHITESPACE
from escrutinio.operators import tally
from escrutinio.plans import crawl

PRE = re.compile(r"<pre[^>]*>(.*?)</pre>", re.S | re.I)
ENVELOPE = re.compile(r'\{"success"\s*:\s*(true|false)')


def app_shell(text):
    h = text[:3000].lower()
    return "<app-root" in h or "<!doctype html" in h or ("<html" in h and "main-" in h) or ("runtime" in h and "polyfills" in h)


def parse(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def decode(body):
    if body is None:
        return None
    t = html.unescape(body).strip()
    if t.startswith("{") or t.startswith("["):
        return parse(t)
    m = PRE.search(t)
    if m:
        return parse(html.unescape(m.group(1)).strip())
    if app_shell(t):
        return None
    m = ENVELOPE.search(t)
    if m and t.rstrip().endswith("}"):
        return parse(t[m.start():])
    return None


def chosen(folder):
    rows = []
    for name in ("ubigeo_responses", "api_responses"):
        rows += pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["status"] != 200:
            continue
        doc = decode(r["body"])
        if not isinstance(doc, dict) or doc.get("data") is None:
            continue
        rank = (r["fetched_at"], r["response_id"])
        if r["request_key"] not in best or rank > best[r["request_key"]][0]:
            best[r["request_key"]] = (rank, r, doc["data"])
    return best


def text_of(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return value if isinstance(value, str) else json.dumps(value)


def url_param(url, name):
    m = re.search(r"[?&]" + name + r"=([^&#]*)", url)
    return m.group(1) if m else None


def as_int(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, float) and math.isfinite(value):
        return int(value)
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value.strip(WHITESPACE)):
        return int(value.strip(WHITESPACE))
    return None


def brute_force_tally(folder):
    best = chosen(folder)
    by_endpoint = defaultdict(list)
    for rank, r, data in best.values():
        by_endpoint[r["endpoint"]].append((rank, r, data))
    deps = {}
    if by_endpoint["/ubigeos/departamentos"]:
        _, _, data = max(by_endpoint["/ubigeos/departamentos"], key=lambda x: x[0])
        for e in data if isinstance(data, list) else []:
            deps[(text_of(e.get("ubigeo")) or "").strip(WHITESPACE)] = e.get("nombre")
    provinces = {}
    for _, r, data in by_endpoint["/ubigeos/provincias"]:
        asked = url_param(r["url"], "idUbigeoDepartamento")
        if asked in deps:
            for e in data if isinstance(data, list) else []:
                provinces[(text_of(e.get("ubigeo")) or "").strip(WHITESPACE)] = deps[asked]
    districts = defaultdict(list)
    for _, r, data in by_endpoint["/ubigeos/distritos"]:
        asked = url_param(r["url"], "idUbigeoProvincia")
        if asked in provinces:
            for e in data if isinstance(data, list) else []:
                districts[(text_of(e.get("ubigeo")) or "").strip(WHITESPACE)].append(provinces[asked])
    pages = {}
    for key, (_, r, data) in best.items():
        m = re.fullmatch(r"raw/actas/listado/(.+)_pagina_([0-9]+)\.json", key)
        if m:
            pages[(m.group(1), int(m.group(2)))] = data
    details = {}
    for key, (_, r, data) in best.items():
        m = re.fullmatch(r"raw/actas/detalle/(.+)\.json", key)
        if m and isinstance(data, dict) and as_int(m.group(1)) is not None:
            details[int(m.group(1))] = data
    tally = defaultdict(int)
    for (district, page), data in pages.items():
        first = pages.get((district, 0))
        if not isinstance(first, dict) or not isinstance(data, dict):
            continue
        total = as_int(first.get("totalPaginas"))
        if total is not None and page >= total:
            continue
        for item in data.get("content") or []:
            sheet = as_int(item.get("id")) if isinstance(item, dict) else None
            if sheet is None or sheet not in details:
                continue
            options = details[sheet].get("detalle")
            for department in districts.get(district, []):
                for option in options if isinstance(options, list) else []:
                    name = department.strip(WHITESPACE) if department is not None else "DESCONOCIDO"
                    party = option.get("nagrupacionPolitica")
                    if not party or (isinstance(party, (int, float)) and party == 0):
                        desc = option.get("descripcion")
                        party = desc.strip(WHITESPACE) if isinstance(desc, str) else (text_of(desc) or "VOTOS BLANCOS/NULOS")
                    else:
                        party = text_of(party)
                    votes = option.get("nvotos")
                    votes = as_int(votes) if not isinstance(votes, str) else as_int(votes)
                    tally[(name, party)] += votes or 0
    return dict(tally)


def check(spark, folder):
    expected = brute_force_tally(folder)
    got = {(r.nombre_departamento, r.partido): r.votos for r in crawl.vote_tally(spark, folder).collect()}
    assert got == expected


def test_vote_tally_small(spark, small):
    check(spark, small)


def test_vote_tally_odd(spark, odd):
    check(spark, odd)


def test_tally_by_district_adds_up(spark, small):
    by_district = crawl.vote_tally_by_district(spark, small).groupBy("nombre_departamento", "partido").sum("votos")
    summed = {(r[0], r[1]): r[2] for r in by_district.collect()}
    assert summed == brute_force_tally(small)


def test_a_party_is_told_by_one_look_at_its_value(spark):
    none = ["null", "false", "0", "-0.0", "0.00", "0e5", '""', "[]", "{}"]
    some = ["true", "7", "0.5", "1e-30", '"0"', '" "', '"null"', "[0]", '{"a":0}']
    values = spark.createDataFrame([(text,) for text in none + some], "text string").withColumn("party", F.parse_json("text"))
    found = {row.text for row in values.where(tally.is_falsy(F.col("party"))).collect()}
    assert found == set(none)
    assert str(tally.is_falsy(F.col("party"))).count("party") == 1
