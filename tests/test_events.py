"""Shop-event decoding, enrichment and running counts, checked against plain
Python readings of the same log."""

import datetime as dt
import json
import math
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from escrutinio.operators import events as ev
from escrutinio.plans import events as plans
from escrutinio.sources.tables import read_table
from escrutinio.streaming import shop

MEMBERS = ("user", "event", "product", "category", "city", "price", "timestamp")


def py_text(value):
    if value is None:
        return None, False
    if isinstance(value, bool):
        return ("true" if value else "false"), False
    if isinstance(value, (dict, list)):
        return None, True
    return (value if isinstance(value, str) else json.dumps(value)), False


def py_price(value):
    if value is None:
        return 0
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        return None
    if isinstance(value, str):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            return None
        value = float(value)
    if isinstance(value, float):
        if not math.isfinite(value):
            return None
        value = int(value)
    return value if -(2**31) <= value < 2**31 else None


def py_decode(value):
    if value is None or value == "":
        return None
    try:
        doc, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return None
    if not isinstance(doc, dict) or set(doc) - set(MEMBERS):
        return None
    out = {}
    for name in MEMBERS:
        if name == "price":
            out[name] = py_price(doc.get(name))
            if out[name] is None:
                return None
        else:
            out[name], bad = py_text(doc.get(name))
            if bad:
                return None
    return out


def py_events(folder):
    rows = pq.read_table(f"{folder}/event_log.parquet").to_pylist()
    seen, out = set(), {}
    for r in rows:
        if r["topic"] != ev.SHOP_TOPIC or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        value = r["value"].decode("utf-8") if r["value"] is not None else None
        decoded = py_decode(value)
        if decoded is not None:
            out[(r["partition"], r["offset"])] = dict(decoded, arrival=r["timestamp"])
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = {k: tuple(v[m] for m in MEMBERS) for k, v in py_events(folder).items()}
    got = {(r.partition, r.offset): tuple(r[m] for m in MEMBERS) for r in plans.decode_events(spark, folder).collect()}
    assert got == expected


def test_made_up_values(spark):
    # Made-up message values for the test.
    values = [
        '{"user": "u", "event": "PURCHASE", "price": "12"} tail',
        '{"user": "u", "event": "VIEW_PRODUCT", "price": 12.9, "extra": 1}',
        '{"user": 7, "event": "ADD_CART", "price": -3.7, "event": "SEARCH"}',
        '{"event": "X", "price": 99999999999}',
        '{"event": "X", "price": "abc"}',
        '[1, 2]',
        '{"cut": ',
        "",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    got = {r.offset: (r.reason, r.user, r.event, r.price) for r in ev.decode_shop_events(df).collect()}
    assert got[0] == (None, "u", "PURCHASE", 12)
    assert got[1][0] == "unknown_member"
    assert got[2] == (None, "7", "SEARCH", -3)
    assert got[3][0] == "bad_price" and got[4][0] == "bad_price"
    assert got[5][0] == got[6][0] == "not_json_object"
    assert got[7][0] == "empty"


def test_enrich_calendar(spark):
    rows = [
        (0, "2026-07-20T19:15:20"),
        (1, "2026-07-18T00:00"),
        (2, "2026-07-19T23:59:59.123456789"),
        (3, "2026-07-20 19:15:20"),
        (4, "2026-07-20T19:15:20Z"),
        (5, "2026-07-20"),
        (6, "2026-02-30T10:00:00"),
        (7, None),
    ]
    df = spark.createDataFrame([(0, o, "E", t) for o, t in rows], "partition int, offset long, event string, timestamp string")
    enriched, rejects = ev.enrich_events(df)
    got = {r.offset: (r.hour, r.day, r.month, r.weekend) for r in enriched.collect()}
    assert got == {0: (19, 20, 7, False), 1: (0, 18, 7, True), 2: (23, 19, 7, True)}
    assert {r.offset for r in rejects.collect()} == {3, 4, 5, 6, 7}


def test_running_totals_follow_arrival_order(spark, small):
    events = py_events(small)
    order = sorted((v["arrival"], k[0], k[1], v["event"]) for k, v in events.items() if v["event"] is not None)
    seen, expected = {}, {}
    for _, part, off, event in order:
        seen[event] = seen.get(event, 0) + 1
        expected[(part, off)] = seen[event]
    got = {(r.partition, r.offset): r.running_total for r in plans.running_count_history(spark, small).collect()}
    assert got == expected


def test_stream_restart_equals_batch(spark, small):
    log = pq.read_table(f"{small}/event_log.parquet")
    source = tempfile.mkdtemp(prefix="log-")
    output = tempfile.mkdtemp(prefix="stream-")
    third = log.num_rows // 3
    pq.write_table(log.slice(0, third), os.path.join(source, "part-0.parquet"))
    pq.write_table(log.slice(third, third), os.path.join(source, "part-1.parquet"))
    shop.run_shop_stream(spark, source, output)
    pq.write_table(log.slice(2 * third), os.path.join(source, "part-2.parquet"))
    shop.run_shop_stream(spark, source, output)
    got = {(r.counter, r.key): r.total for r in shop.final_counts(spark, output).collect()}
    events = ev.decode_events(read_table(spark, small, "event_log"))[0]
    expected = {("event", r.event): r.total for r in ev.event_type_counts(events).collect()}
    expected.update({("product", r.product): r.views for r in ev.product_view_counts(events).collect()})
    assert got == expected
    updates = shop.count_updates(spark, output)
    assert updates.select("batch_id").distinct().count() >= 2
    assert updates.groupBy("batch_id", "counter", "key").count().filter("count > 1").count() == 0


def test_counts_after_each_event_go_on_over_a_restart(spark, small, monkeypatch):
    monkeypatch.setattr(shop, "BATCHES_PER_SNAPSHOT", 2)
    log = pq.read_table(f"{small}/event_log.parquet").sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    source, output = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="stream-")
    fourth = -(-log.num_rows // 4)
    for part in range(4):  # a run each, so every part is a batch of its own
        pq.write_table(log.slice(part * fourth, fourth), os.path.join(source, f"part-{part}.parquet"))
        shop.run_shop_stream(spark, source, output, outputs=("counts",))
    rows = shop.event_counts(spark, output).collect()
    got = {(r.partition, r.offset): r.total for r in rows if r.counter == "event"}
    assert got == {(r.partition, r.offset): r.running_total for r in plans.running_count_history(spark, small).collect()}
    seen, views = {}, {}
    for key, event in sorted(py_events(small).items(), key=lambda item: (item[1]["arrival"], *item[0])):
        if event["event"] == "VIEW_PRODUCT" and event["product"] is not None:
            seen[event["product"]] = views[key] = seen.get(event["product"], 0) + 1
    assert {(r.partition, r.offset): r.total for r in rows if r.counter == "product"} == views


def test_consumer_resume_commits(spark, small):
    commits = tempfile.mkdtemp(prefix="commits-") + "/commits"

    def broken(rows):
        raise OSError("the reader failed")

    with pytest.raises(OSError):
        plans.resume_stream(spark, small, commits_path=commits, deliver=broken)
    first = plans.resume_stream(spark, small, commits_path=commits).count()
    lag = plans.consumer_lag(spark, small).filter("group_id = 'flink-tienda' and topic = 'eventos-tienda'")
    assert first == sum(r.lag if r.lag is not None else r.log_end_offset for r in lag.collect())
    assert plans.resume_stream(spark, small, commits_path=commits).count() == 0


def _moment(text):
    """The ISO local date-time as microseconds, or None."""
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?", text):
        return None
    try:
        return (dt.datetime.fromisoformat(text[:26]) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sessions_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    gap = 30 * 60 * 1_000_000
    by_user = {}
    for members in {tuple(e[m] for m in MEMBERS) for e in py_events(folder).values()}:
        at = _moment(members[6])
        if members[0] is not None and at is not None:
            by_user.setdefault(members[0], []).append((at, members[1], members[5]))
    expected = set()
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r[0])
        visits = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - visits[-1][-1][0] < gap:
                visits[-1].append(row)
            else:
                visits.append([row])
        for visit in visits:
            kinds = [kind for _, kind, _ in visit]
            counts = (len(visit), *[kinds.count(k) for k in ("VIEW_PRODUCT", "ADD_CART", "PURCHASE")])
            paid = sum(price for _, kind, price in visit if kind == "PURCHASE")
            expected.add((user, visit[0][0], visit[-1][0], *counts, paid))
    found = plans.shopping_sessions(spark, folder).selectExpr(
        "user", "unix_micros(inicio)", "unix_micros(fin)", "eventos", "vistas", "carritos", "compras", "importe"
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected)
    assert set(rows) == expected


def test_a_gap_of_exactly_thirty_minutes_parts_sessions(spark):
    """Events made up for this test."""
    times = ["2026-01-01T10:20", "2026-01-01T10:49:59.999999", "2026-01-01T11:19:59.999999", "2026-01-01T11:20", "2026-01-01T11:20"]
    rows = [("u", "PURCHASE", "p", None, None, 2, t) for t in times]
    events = spark.createDataFrame(rows, "user string, event string, product string, category string, city string, price int, timestamp string")
    found = ev.shopping_sessions(events).orderBy("inicio").collect()
    assert [(r.eventos, r.importe) for r in found] == [(2, 4), (2, 4)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_first_faults_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    good = py_events(folder)
    records = {}
    for r in pq.read_table(f"{folder}/event_log.parquet").to_pylist():
        if r["topic"] == ev.SHOP_TOPIC:
            records.setdefault(r["partition"], set()).add(r["offset"])
    expected = set()
    for partition, offsets in records.items():
        stop = (None, None, len(offsets))
        for n, offset in enumerate(sorted(offsets)):
            event = good.get((partition, offset))
            faults = {
                "decode": event is None,
                "event": event and event["event"] is None,
                "timestamp": event and _moment(event["timestamp"]) is None,
                "product": event and event["event"] == "VIEW_PRODUCT" and event["product"] is None,
            }
            fault = next((name for name, bad in faults.items() if bad), None)
            if fault:
                stop = (offset, fault, n)
                break
        expected.add((partition, *stop))
    assert {tuple(r) for r in plans.strict_event_stream(spark, folder).collect()} == expected


def test_strict_stream_names_the_bad_record(spark, tmp_path):
    """Messages made up for this test."""
    good = '{"user": "u", "event": "SEARCH", "timestamp": "2026-01-01T10:00"}'
    for name, last in (("clean", good), ("broken", '{"event": "VIEW_PRODUCT", "timestamp": "2026-01-01T10:00"}')):
        rows = [(ev.SHOP_TOPIC, 3, n, None, text.encode(), dt.datetime(2026, 1, 1)) for n, text in enumerate([good, last])]
        spark.createDataFrame(rows, shop.LOG_SCHEMA).write.parquet(str(tmp_path / name))
    shop.run_shop_stream(spark, str(tmp_path / "clean"), str(tmp_path / "out"), strict=True)
    assert [tuple(r) for r in shop.final_counts(spark, str(tmp_path / "out")).collect()] == [("event", "SEARCH", 2)]
    with pytest.raises(Exception, match="partition 3, offset 1: product"):
        shop.run_shop_stream(spark, str(tmp_path / "broken"), str(tmp_path / "bad"), strict=True)
