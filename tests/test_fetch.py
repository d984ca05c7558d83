"""Fetching with a fake transport: every outcome becomes a response row."""

from email.message import Message
from types import SimpleNamespace

import pytest

from escrutinio.operators.payloads import decode_bodies
from escrutinio.sources.fetch import HttpSession, fetch_responses, next_slot


def make_transport():
    # Built inside a function so that it travels to executors by value.
    def fake_transport(url, timeout):
        # Made-up responses for the test: one good body, one server error, one
        # connection failure.
        if url.endswith("/ok"):
            return {"status": 200, "content_type": "application/json", "headers": {"X": "1"}, "body": '{"success": true, "data": [1]}'}
        if url.endswith("/bad"):
            return {"status": 500, "content_type": "text/html", "headers": {}, "body": "<html>error</html>"}
        raise ConnectionError("refused")

    return fake_transport


def test_every_outcome_is_a_row(spark):
    requests = spark.createDataFrame(
        [("/x", "k1", "http://h/ok"), ("/x", "k2", "http://h/bad"), ("/x", "k3", "http://h/down")],
        "endpoint string, request_key string, url string",
    )
    rows = fetch_responses(requests, transport=make_transport(), requests_per_second=None, parallelism=2)
    landed = {r.request_key: r for r in rows.collect()}
    assert set(landed) == {"k1", "k2", "k3"}
    assert landed["k1"].status == 200 and landed["k1"].headers == {"X": "1"}
    assert landed["k2"].status == 500
    assert landed["k3"].status is None and "refused" in landed["k3"].error and landed["k3"].body is None
    outcomes = {r.request_key: r.outcome for r in decode_bodies(rows).collect()}
    assert outcomes == {"k1": "ok", "k2": "no_json", "k3": "no_body"}


@pytest.mark.parametrize("tasks", [1, 8])
def test_tasks_share_one_rate(tasks):
    sent = []
    for task in range(tasks):
        now, slot = 1000.03, 0
        while now < 1010:
            slot = next_slot(now, slot, 20, task, tasks)
            now = slot / 20
            sent.append(slot)
    # Ten seconds at 20 requests a second, whatever the number of tasks, and never two at once.
    assert len(set(sent)) == len(sent)
    assert len([slot for slot in sent if slot < 1010 * 20]) == 199


class MadeUpServer:
    """Stands in for connections: answers by path and notes what it was asked."""

    def __init__(self):
        self.opened, self.asked, self.drops = 0, [], 0

    def connect(self, scheme, host, timeout):
        self.opened += 1
        return self

    def request(self, method, path, headers):
        if self.drops:
            self.drops -= 1
            raise ConnectionResetError("closed while idle")
        self.asked.append((path, headers.get("Cookie")))

    def getresponse(self):
        path, headers = self.asked[-1][0], Message()
        headers["Content-Type"] = "text/plain"
        if path == "/start":
            headers["Set-Cookie"] = "visit=7"
        if path == "/moved":
            headers["Location"] = "/new"
        status = {"/moved": 302, "/bad": 500}.get(path, 200)
        return SimpleNamespace(status=status, headers=headers, info=lambda: headers, read=path.encode)

    def close(self):
        pass


def test_a_session_keeps_its_connection_and_cookies():
    server = MadeUpServer()
    session = HttpSession(first_page="http://example.com/start", connect=server.connect)
    answers = [session(f"http://example.com{path}", 5) for path in ("/a", "/moved", "/bad")]
    assert [(got["status"], got["body"]) for got in answers] == [(200, "/a"), (200, "/new"), (500, "/bad")]
    assert server.asked == [("/start", None), *((path, "visit=7") for path in ("/a", "/moved", "/new", "/bad"))]
    assert server.opened == 1
    server.drops = 1
    assert session("http://example.com/b", 5)["body"] == "/b"
    assert server.opened == 2
    server.drops = 2
    with pytest.raises(ConnectionError):
        session("http://example.com/c", 5)
