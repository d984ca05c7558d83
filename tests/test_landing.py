"""The landed raw table: each response once, and read without moving payloads."""

import re

from escrutinio.plans import crawl, landing
from escrutinio.sources.tables import read_responses


def test_tally_from_the_landed_table_moves_no_payload(spark, small, tmp_path):
    target = str(tmp_path / "it's raw")
    responses = read_responses(spark, small)
    landing.land_raw(spark, responses.where("response_id % 2 = 0"), target)
    found = crawl.landed_vote_tally(spark, small, target)
    assert {tuple(row) for row in found.collect()} == {tuple(row) for row in crawl.vote_tally(spark, small).collect()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "payload" in plan
    simple = found._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\(([a-z_]+)", simple)
    assert moved and "request_key" not in moved

    rows = landing.read_raw(spark, target)
    assert rows.count() == rows.select("response_id").distinct().count()
    landing.land_raw(spark, responses, target)
    assert landing.read_raw(spark, target).count() == rows.count()


def test_bodies_are_decoded_once_before_they_are_filtered(spark, tmp_path, monkeypatch):
    # Made-up responses: one that decodes and one that does not.
    rows = [(1, "/actas/{id}", "a", "u", 200, '{"data":{"id":1}}'), (2, "/actas/{id}", "b", "u", 200, "{")]
    responses = spark.createDataFrame(rows, "response_id bigint, endpoint string, request_key string, url string, status int, body string")
    given = []
    monkeypatch.setattr(landing, "land_decoded", lambda spark, decoded, *rest: given.append(decoded))
    landing.land_raw(spark, responses.selectExpr("*", "current_timestamp() AS fetched_at"), str(tmp_path / "crudo"))
    usable = given[0].where("outcome = 'ok'")
    assert "from_json" not in usable._jdf.queryExecution().optimizedPlan().toString()
    assert [(row.response_id, row.payload) for row in usable.collect()] == [(1, '{"data":{"id":1}}')]
