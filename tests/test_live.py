"""The live crawl against a small made-up API."""

import json

from pyspark.sql import functions as F

from escrutinio.plans.live import live_crawl
from escrutinio.session import work_location
from escrutinio.sources.fetch import fetch_responses
from escrutinio.sources.responses import chosen_responses
from escrutinio.sources.tables import read_responses

FAILS = {"/actas?pagina=1&tamanio=100&idAmbitoGeografico=1&idUbigeo=10102", "/actas/8"}
SENT = {
    "raw/fecha/listarFecha.json",
    "raw/ubigeos/departamentos/departamentos.json",
    "raw/ubigeos/provincias/010000.json",
    "raw/ubigeos/provincias/020000.json",
    "raw/ubigeos/distritos/010100.json",
    "raw/locales/010101.json",
    "raw/locales/010102.json",
    "raw/actas/listado/010101_pagina_0.json",
    "raw/actas/listado/010102_pagina_0.json",
    "raw/actas/listado/010102_pagina_1.json",
    "raw/actas/listado/010102_pagina_2.json",
    "raw/actas/detalle/7.json",
    "raw/actas/detalle/8.json",
    "raw/actas/detalle/9.json",
}
FAILED = {"raw/ubigeos/provincias/020000.json", "raw/actas/listado/010102_pagina_1.json", "raw/actas/detalle/8.json"}


def transport_for(fails):
    place = lambda *codes: [{"ubigeo": code, "nombre": "X"} for code in codes]
    page = lambda total, *ids: {"totalPaginas": total, "content": [{"id": sheet} for sheet in ids]}
    listing = "/actas?pagina=%d&tamanio=100&idAmbitoGeografico=1&idUbigeo=%s"
    scope = "?idEleccion=10&idAmbitoGeografico=1"
    answers = {
        "/fecha/listarFecha": ["2026-04-12"],
        "/ubigeos/departamentos" + scope: place(" 010000 ", "020000", "010000"),
        "/ubigeos/provincias" + scope + "&idUbigeoDepartamento=010000": place("010100"),
        "/ubigeos/distritos" + scope + "&idUbigeoProvincia=010100": place("010101", "010102"),
        "/ubigeos/locales?idUbigeo=010101": [],
        "/ubigeos/locales?idUbigeo=010102": [],
        listing % (0, "10101"): page(None, 7, None),
        listing % (0, "10102"): page(3, 7, 8),
        listing % (1, "10102"): page(3, 8),
        listing % (2, "10102"): page(3, 8, 9),
        "/actas/7": {"id": 7},
        "/actas/8": {"id": 8},
        "/actas/9": {"id": 9},
    }

    def get(url, timeout):
        asked = url.removeprefix("http://h")
        if asked in fails or asked not in answers:
            raise ConnectionError("refused")
        return {"status": 200, "body": json.dumps({"success": True, "data": answers[asked]})}

    return get


def crawl(spark, fails, **options):
    fetch = lambda requests: fetch_responses(requests, transport_for(fails), requests_per_second=None)
    rows = live_crawl(spark, "http://h", fetch, **options).collect()
    assert len(rows) == len({row.request_key for row in rows})
    return {row.request_key: row.obtenida for row in rows}


def test_follows_every_answer_and_goes_on_after_a_stop(spark):
    landing = work_location(spark, "rastreo")
    assert crawl(spark, FAILS, landing=landing) == {key: key not in FAILED for key in SENT}
    landed = spark.read.option("recursiveFileLookup", "true").parquet(landing)
    assert landed.count() == len(SENT)
    again = crawl(spark, set(), earlier=landed)
    assert again == {key: "provincias" not in key for key in FAILED}


def test_asks_the_same_addresses_as_landed_responses_came_from(spark, small):
    landed = read_responses(spark, small)
    answers = chosen_responses(landed).select("request_key", F.concat(F.lit('{"data":'), F.to_json("data"), F.lit("}")).alias("body"))
    answers = answers.persist()
    asked = []

    def fetch(requests):
        asked.append(requests.select("request_key", "url"))
        rows = requests.join(answers, "request_key", "left")
        columns = {"response_id": F.lit(1).cast("bigint"), "status": F.lit(200), "fetched_at": F.current_timestamp()}
        return rows.withColumns(columns)

    live_crawl(spark, "https://resultados.example.invalid/presentacion-backend", fetch)
    sent = {row.request_key: row.url for requests in asked for row in requests.collect()}
    came = {row.request_key: row.url for row in landed.select("request_key", "url").distinct().collect()}
    both = sent.keys() & came.keys()
    assert len(both) > 200 and {key: sent[key] for key in both} == {key: came[key] for key in both}
