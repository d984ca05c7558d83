"""Jobs over a crawl and a message log small enough to work out by hand.

All responses and messages are made up for these tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from escrutinio.operators.tally import tally_reconciliation
from escrutinio.plans import crawl, events

RESPONSE = (
    "response_id bigint, endpoint string, request_key string, url string, status int, content_type string, "
    "headers map<string,string>, body string, error string, fetched_at timestamp"
)
START = dt.datetime(2026, 4, 12, 8, 0)


def answers(first_id, rows):
    """Response rows from (endpoint, request key, url, status, data or body), a minute apart."""
    out = []
    for at, (endpoint, key, url, status, data) in enumerate(rows):
        body = data if data is None or isinstance(data, str) else json.dumps({"success": True, "data": data})
        error = "ConnectionError: refused" if status is None else None
        out.append((first_id + at, endpoint, key, url, status, "application/json", {"X": "1"}, body, error, START + dt.timedelta(minutes=at)))
    return out


def places(*pairs):
    return [{"ubigeo": code, "nombre": name} for code, name in pairs]


GEOGRAPHY = [
    ("/fecha/listarFecha", "raw/fecha/listarFecha.json", "http://h/fecha", 200, {"fecha": "old"}),
    ("/fecha/listarFecha", "raw/fecha/listarFecha.json", "http://h/fecha", 200, {"fecha": "new"}),
    ("/fecha/listarFecha", "raw/fecha/listarFecha.json", "http://h/fecha", 500, {"fecha": "failed"}),
    ("/ubigeos/departamentos", "deps", "http://h/d", 200, places((" 020000 ", "ANCASH"), ("010000", "AMAZONAS"), ("030000", "APURIMAC"))),
    ("/ubigeos/provincias", "p1", "http://h/p?idUbigeoDepartamento=010000", 200, places(("010100", "CHACHAPOYAS"))),
    ("/ubigeos/provincias", "p2", "http://h/p?idUbigeoDepartamento=020000", 200, places(("020100", "HUARAZ"), ("020200", "AIJA"))),
    ("/ubigeos/distritos", "d1", "http://h/q?idUbigeoProvincia=010100", 200, places(("010101", "CHACHAPOYAS"), ("010102", "ASUNCION"))),
    ("/ubigeos/distritos", "d2", "http://h/q?idUbigeoProvincia=020100", 200, []),
    ("/ubigeos/distritos", "d3", "http://h/q?idUbigeoProvincia=020200", 200, places(("020201", "AIJA"))),
    ("/ubigeos/locales", "l1", "http://h/l?idUbigeo=010101", 200, [{"codigoLocalVotacion": "0007", "nombreLocalVotacion": " IE 7 "}, {"codigoLocalVotacion": "0008"}]),
    ("/ubigeos/locales", "l2", "http://h/l?idUbigeo=010102", 200, []),
    ("/ubigeos/locales", "l3", "http://h/l?idUbigeo=990101", 200, [{"codigoLocalVotacion": "0009", "nombreLocalVotacion": "NOWHERE"}]),
]

FILES = [{"id": "a1", "tipo": 1, "nombre": "acta.pdf", "daudFechaCreacion": "12/04/2026"}, {"id": "a2", "descripcion": "copy"}]
SHEETS = [
    ("/actas", "raw/actas/listado/010101_pagina_0.json", "http://h/a", 200, {"totalPaginas": 1, "content": [
        {"id": 11, "codigoMesa": "000011", "totalElectoresHabiles": "300", "idMesa": "none", "porcentajeParticipacionCiudadana": 81.5},
        {"id": None, "codigoMesa": "000012"},
        {"id": 13},
        {"id": 11, "codigoMesa": "000011"},
    ]}),
    # Beyond the total of page 0, and a district without a page 0.
    ("/actas", "raw/actas/listado/010101_pagina_4.json", "http://h/a", 200, {"content": [{"id": 14}]}),
    ("/actas", "raw/actas/listado/020201_pagina_2.json", "http://h/a", 200, {"content": [{"id": 13}]}),
    ("/actas/{id}", "raw/actas/detalle/11.json", "http://h/a/11", 200, {"id": 11, "codigoMesa": "000011", "archivos": FILES}),
    ("/actas/{id}", "raw/actas/detalle/13.json", "http://h/a/13", 500, "x" * 9000),
    ("/actas/{id}", "raw/actas/detalle/13.json", "http://h/a/13", None, None),
    ("/actas/{id}", "raw/actas/detalle/11.json", "http://h/a/11", 200, "<html><app-root></app-root></html>"),
]


def shop(event, product="P1", user="u1", timestamp="2026-04-11T10:05:00"):
    return json.dumps({"user": user, "event": event, "product": product, "price": 5, "timestamp": timestamp})


MESSAGES = [
    ("eventos-tienda", 0, 0, None, shop("VIEW_PRODUCT")),
    ("eventos-tienda", 0, 1, None, shop("PURCHASE", user=None)),
    ("eventos-tienda", 0, 2, None, "not an event"),
    ("eventos-tienda", 0, 3, None, shop("VIEW_PRODUCT", timestamp="yesterday")),
    ("eventos-tienda", 0, 4, None, shop(None, product=None)),
    ("eventos-tienda", 0, 5, None, shop("purchase")),
    ("eventos-tienda", 0, 6, None, None),
    ("votos-mesa", 0, 0, None, "LIMA:mesa=1 votos=2"),
    ("votos-mesa", 0, 1, None, "LIMA:mesa=1 votos=2"),
    ("votos-mesa", 0, 2, "CUSCO", "mesa=2 votos=3"),
    ("votos-mesa", 0, 3, None, "no separator"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("crawl"))
    spark.createDataFrame(answers(1, GEOGRAPHY), RESPONSE).coalesce(1).write.parquet(f"{place}/ubigeo_responses.parquet")
    spark.createDataFrame(answers(101, SHEETS), RESPONSE).coalesce(1).write.parquet(f"{place}/api_responses.parquet")
    log = [
        (topic, part, offset, key and key.encode(), value and value.encode(), START + dt.timedelta(seconds=at))
        for at, (topic, part, offset, key, value) in enumerate(MESSAGES)
    ]
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    spark.createDataFrame(log, schema).coalesce(1).write.parquet(f"{place}/event_log.parquet")
    return place


def rows(frame):
    """All rows as tuples, in a fixed order."""
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_election_date_is_the_latest_usable_one(spark, folder):
    assert [json.loads(row.data) for row in crawl.read_election_date(spark, folder).collect()] == [{"fecha": "new"}]


def test_polling_places(spark, folder):
    assert rows(crawl.read_polling_places(spark, folder)) == [
        ("010101", "0007", " IE 7 "),
        ("010101", "0008", None),
        ("990101", "0009", "NOWHERE"),
    ]
    district = ("010000", "AMAZONAS", "010100", "CHACHAPOYAS", "010101", "CHACHAPOYAS")
    assert rows(crawl.polling_place_table(spark, folder)) == [(*district, "0007", " IE 7 "), (*district, "0008", None)]


def test_departments_by_code_and_weight(spark, folder):
    assert rows(crawl.select_departments(spark, folder, ["020000", "020000", "10000", "999999"])) == [("020000", "ANCASH")]
    with pytest.raises(ValueError):
        crawl.select_departments(spark, folder, [])
    assert rows(crawl.department_weights(spark, folder)) == [("010000", "AMAZONAS", 2), ("020000", "ANCASH", 1), ("030000", "APURIMAC", 0)]
    assert rows(crawl.departments_by_weight(spark, folder)) == [
        (1, "010000", "AMAZONAS", 2),
        (2, "020000", "ANCASH", 1),
        (3, "030000", "APURIMAC", 0),
    ]
    # The heaviest goes to worker 0; the others follow to worker 1, whose total is smaller each time.
    assert rows(crawl.assign_departments(spark, folder, 2)) == [
        ("010000", "AMAZONAS", 2, 0),
        ("020000", "ANCASH", 1, 1),
        ("030000", "APURIMAC", 0, 1),
    ]


def test_sheet_listing(spark, folder):
    listed = crawl.sheet_listing(spark, folder).collect()
    assert sorted((row.id_acta or 0, row.codigo_mesa) for row in listed if row.id_acta != 13) == [(0, "000012"), (11, "000011"), (11, "000011")]
    assert len(listed) == 4 and {row.nombre_distrito for row in listed} == {"CHACHAPOYAS"}
    full = next(row for row in listed if row.total_electores_habiles is not None)
    assert (full.total_electores_habiles, full.id_mesa, full.porcentaje_participacion_ciudadana, full.estado_acta) == (300, None, 81.5, None)


def test_details_to_fetch(spark, folder):
    assert rows(crawl.detail_candidates(spark, folder)) == [(11,), (13,)]
    assert rows(crawl.detail_candidates(spark, folder, descargar_detalle=False)) == []
    assert rows(crawl.pending_detail_ids(spark, folder)) == [
        ("010101", 13, "raw/actas/detalle/13.json", 2, None),
        ("010101", 14, "raw/actas/detalle/14.json", 0, None),
        ("020201", 13, "raw/actas/detalle/13.json", 2, None),
    ]


def test_attachments(spark, folder):
    assert rows(crawl.sheet_attachments(spark, folder)) == [
        (11, "000011", "a1", "1", "acta.pdf", None, "12/04/2026"),
        (11, "000011", "a2", None, None, "copy", None),
    ]


def test_quarantine(spark, folder):
    held = {row.response_id: row for row in crawl.quarantine_responses(spark, folder).collect()}
    assert {at: (row.status, row.outcome) for at, row in held.items()} == {
        3: (500, "ok"),
        105: (500, "no_json"),
        106: (None, "no_body"),
        107: (200, "app_shell"),
    }
    assert held[105].body_head == "x" * 8000 and held[105].headers == {"X": "1"}
    assert held[106].body_head is None and held[106].error == "ConnectionError: refused"


def test_election_crawl_counts_what_it_writes(spark, folder, tmp_path):
    output = str(tmp_path / "run")
    counted = Row(
        departamentos=3, provincias=3, distritos=3, locales=2, actas_listado=4,
        actas_detalle=1, votos_detalle=0, lineas_tiempo=0, archivos_acta=2, errores_detalle=1,
    )
    for _ in range(2):
        assert crawl.election_crawl(spark, folder, output).first() == counted
        assert spark.read.text(f"{output}/tablas/archivos_acta").count() == 2
        assert spark.read.parquet(f"{output}/crudo").count() == 16
        assert rows(spark.read.parquet(f"{output}/cuarentena")) == rows(crawl.quarantine_responses(spark, folder))


def test_events_passed_on(spark, folder):
    assert rows(events.received_events(spark, folder)) == [
        (0, 0, "VIEW_PRODUCT", "P1", "u1"),
        (0, 1, "PURCHASE", "P1", None),
        (0, 3, "VIEW_PRODUCT", "P1", "u1"),
        (0, 4, None, None, "u1"),
        (0, 5, "purchase", "P1", "u1"),
    ]
    assert rows(events.purchase_intent_events(spark, folder)) == [(0, 1, "PURCHASE", "P1", None)]


def test_rejected_events_are_written(spark, folder, tmp_path):
    assert events.decode_events(spark, folder, str(tmp_path / "values")).count() == 5
    assert rows(spark.read.parquet(str(tmp_path / "values"))) == [(0, 2, "not an event", "not_json_object"), (0, 6, None, "empty")]
    assert events.enrich_events(spark, folder, str(tmp_path / "times")).count() == 4
    assert rows(spark.read.parquet(str(tmp_path / "times"))) == [(0, 3, "yesterday", "bad_timestamp")]


def test_stream_lines(spark, folder):
    lines = {}
    for row in events.format_stream_lines(spark, folder).collect():
        assert row.line.startswith(f"{row.tag} | ")
        lines.setdefault(row.offset, set()).add(row.line)
    saturday = "hora=10 dia=11 mes=4 finDeSemana=true"
    assert lines == {
        0: {
            "RECIBIDO | VIEW_PRODUCT | P1 | u1",
            f"TRANSFORMADO | VIEW_PRODUCT | {saturday}",
            "CONTEO_EVENTOS | VIEW_PRODUCT = 1",
            "PRODUCTO_ACTIVO | P1 = 1 visualizaciones",
        },
        1: {
            "RECIBIDO | PURCHASE | P1 | null",
            "FILTRADO | PURCHASE | P1 | null",
            f"TRANSFORMADO | PURCHASE | {saturday}",
            "CONTEO_EVENTOS | PURCHASE = 1",
        },
        3: {
            "RECIBIDO | VIEW_PRODUCT | P1 | u1",
            "CONTEO_EVENTOS | VIEW_PRODUCT = 2",
            "PRODUCTO_ACTIVO | P1 = 2 visualizaciones",
        },
        4: {"RECIBIDO | null | null | u1", f"TRANSFORMADO | null | {saturday}"},
        5: {"RECIBIDO | purchase | P1 | u1", f"TRANSFORMADO | purchase | {saturday}", "CONTEO_EVENTOS | purchase = 1"},
    }


def test_messages_and_event_stream(spark, folder):
    assert rows(events.publish_messages(spark, folder)) == [("LIMA", "mesa=1 votos=2")] * 2
    shop_values = [(part, offset, value) for topic, part, offset, _, value in MESSAGES if topic == "eventos-tienda"]
    assert rows(events.read_event_stream(spark, folder)) == sorted(shop_values, key=repr)


def test_tallies_side_by_side(spark):
    schema = "nombre_departamento string, partido string, votos bigint"
    asked = spark.createDataFrame([("LIMA", "A", 10), ("LIMA", "B", 4)], schema)
    filed = spark.createDataFrame([("LIMA", "A", 7), ("CUSCO", "A", 2)], schema)
    assert rows(tally_reconciliation(asked, filed)) == [("CUSCO", "A", 0, 2, 2), ("LIMA", "A", 10, 7, -3), ("LIMA", "B", 4, 0, -4)]
