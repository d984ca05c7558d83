"""The kept tally against hand-worked numbers.  All responses are made up for the tests."""

import datetime as dt
import json
import re

from escrutinio.plans import upkeep
from escrutinio.plans.upkeep import keep_tally_by_day, land_delivery, read_tally

SCHEMA = (
    "response_id bigint, endpoint string, request_key string, url string, status int, content_type string, "
    "headers map<string,string>, body string, error string, fetched_at timestamp"
)


def response(number, hour, key, data):
    endpoint = "/actas" if "listado" in key else "/actas/{id}"
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return (number, endpoint, key, "https://api.invalid", 200, "application/json", {}, json.dumps({"success": True, "data": data}), None, at)


def page(number, hour, district, ids, pages=1, at=0):
    content = [{"id": i} for i in ids]
    return response(number, hour, f"raw/actas/listado/{district}_pagina_{at}.json", {"content": content, "totalPaginas": pages})


def sheet(number, hour, sheet_id, votes):
    options = [{"nagrupacionPolitica": party, "nvotos": n} for party, n in votes.items()]
    return response(number, hour, f"raw/actas/detalle/{sheet_id}.json", {"id": sheet_id, "detalle": options})


def tally(spark, target, delivery):
    return {(row.nombre_departamento, row.partido): row.votos for row in read_tally(spark, target, delivery).collect()}


def test_deliveries_take_back_what_they_replace(spark, tmp_path):
    places = spark.createDataFrame([("010101", "NORTE"), ("020202", "SUR")], "ubigeo_distrito string, nombre_departamento string")
    target = str(tmp_path)
    deliveries = [
        # Sheet 3 stands on a page beyond the total of its district, sheet 4 is not listed yet.
        [page(1, 0, "010101", [1, 2]), page(2, 0, "010101", [3], at=1), sheet(3, 1, 1, {"A": 10, "B": 5}), sheet(4, 1, 3, {"A": 7}), sheet(5, 1, 4, {"C": 0})],
        # A newer response to sheet 1 and an older one to sheet 3; the south lists 1 as well, and 4.
        [sheet(6, 9, 1, {"A": 8}), sheet(7, 0, 3, {"A": 99}), page(8, 9, "020202", [1, 4])],
        # Now the north has two pages, and no longer lists sheet 1.
        [page(9, 20, "010101", [2], pages=2), sheet(10, 20, 4, {})],
    ]
    expected = [
        {("NORTE", "A"): 10, ("NORTE", "B"): 5},
        {("NORTE", "A"): 8, ("SUR", "A"): 8, ("SUR", "C"): 0},
        {("NORTE", "A"): 7, ("SUR", "A"): 8},
    ]
    for number, rows in enumerate(deliveries):
        for _ in range(2 if number == 1 else 1):  # a delivery that is landed again replaces its own parts
            land_delivery(spark, target, spark.createDataFrame(rows, SCHEMA), places, number)
        assert tally(spark, target, number) == expected[number]
    # The same responses as a delivery of their own change nothing.
    land_delivery(spark, target, spark.createDataFrame(deliveries[1], SCHEMA), places, 3)
    assert tally(spark, target, 3) == expected[2]
    assert spark.read.parquet(f"{target}/cambios/entrega=3").count() == 0


def test_changes_add_up_day_by_day(spark, tmp_path, monkeypatch):
    read = []  # the days whose files each landing reads

    def land(spark, target, responses, *rest):
        plan = responses._jdf.queryExecution().executedPlan().toString()
        read.append(re.findall(r"PartitionFilters: \[[^\]]*fecha#\d+ = ([0-9-]+)", plan))
        land_delivery(spark, target, responses, *rest)

    monkeypatch.setattr(upkeep, "land_delivery", land)
    names = {"departamentos": [{"ubigeo": "010000", "nombre": "NORTE"}], "provincias": [{"ubigeo": "010100", "nombre": "P"}], "distritos": [{"ubigeo": "010101", "nombre": "D"}]}
    urls = {"departamentos": "?", "provincias": "?idUbigeoDepartamento=010000", "distritos": "?idUbigeoProvincia=010100"}
    geography = [
        (number, f"/ubigeos/{name}", f"raw/ubigeos/{name}.json", f"https://api.invalid/{urls[name]}", *response(0, 0, "", data)[4:])
        for number, (name, data) in enumerate(names.items())
    ]
    rows = [page(10, 0, "010101", [1, 2]), sheet(11, 1, 1, {"A": 10}), sheet(12, 25, 2, {"A": 1, "B": 3}), sheet(13, 50, 2, {"B": 3})]
    found = keep_tally_by_day(spark, spark.createDataFrame(geography, SCHEMA), spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted((row.fecha.day, row.partido, row.votos, row.cambio) for row in found.collect()) == [
        (1, "A", 10, 10),
        (2, "A", 11, 1),
        (2, "B", 3, 3),
        (3, "A", 10, -1),
    ]
    assert read == [["2026-01-01"], ["2026-01-02"], ["2026-01-03"]]
