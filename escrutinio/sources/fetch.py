"""Fetch API requests over HTTP and land every outcome as a response row.

Requests are spread over tasks, which share one request rate: time is cut into
send slots and dealt to the tasks in turn, so they never need to talk to each
other.  Each task keeps one session, whose connections stay open, and turns
each outcome — a response of any status, or a connection error — into a row
shaped like the landed response tables.  Spark may run a task twice, so callers
write the rows out before anything reads them.  The transport is an argument:
tests pass a fake one, and callers pass their own headers and host.
"""

from __future__ import annotations

import datetime as dt
import math
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from http.cookiejar import CookieJar
from urllib.parse import urljoin
from urllib.request import Request

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "endpoint string, request_key string, url string, status int, content_type string, "
    "headers map<string,string>, body string, error string, fetched_at timestamp"
)

Transport = Callable[[str, float], dict]


REDIRECTS = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 10


def _connect(scheme: str, host: str, timeout: float) -> HTTPConnection:
    return (HTTPSConnection if scheme == "https" else HTTPConnection)(host, timeout=timeout)


class HttpSession:
    """A transport that keeps its connections and cookies from one request to the next.

    Called with a URL, it returns status, content type, headers and body (UTF-8,
    undecodable bytes replaced).  ``first_page`` is asked for once before the
    first request, for servers that hand out cookies there; it may fail.
    """

    def __init__(self, headers: dict[str, str] | None = None, first_page: str | None = None, connect: Callable = _connect):
        self.headers = dict(headers or {})
        self.first_page = first_page
        self.connect = connect
        self.cookies = CookieJar()
        self.connections: dict[tuple[str, str], HTTPConnection] = {}

    def __call__(self, url: str, timeout: float) -> dict:
        if self.first_page:
            page, self.first_page = self.first_page, None
            with suppress(OSError, HTTPException):
                self._follow(page, timeout)
        response, raw = self._follow(url, timeout)
        return {
            "status": response.status,
            "content_type": response.headers.get("Content-Type"),
            "headers": dict(response.headers.items()),
            "body": raw.decode("utf-8", errors="replace"),
        }

    def _follow(self, url: str, timeout: float) -> tuple[HTTPResponse, bytes]:
        for _ in range(MAX_REDIRECTS):
            response, raw = self._get(url, timeout)
            target = response.headers.get("Location")
            if response.status not in REDIRECTS or not target:
                return response, raw
            url = urljoin(url, target)
        raise HTTPException(f"more than {MAX_REDIRECTS} redirects")

    def _get(self, url: str, timeout: float) -> tuple[HTTPResponse, bytes]:
        request = Request(url, headers=self.headers)
        self.cookies.add_cookie_header(request)
        place = (request.type, request.host)
        was_open = place in self.connections
        if not was_open:
            self.connections[place] = self.connect(*place, timeout)
        connection = self.connections[place]
        try:
            connection.request("GET", request.selector, headers=dict(request.header_items()))
            response = connection.getresponse()
            raw = response.read()
        except (OSError, HTTPException) as err:
            self.connections.pop(place).close()
            if was_open and isinstance(err, ConnectionError):  # the server had closed it meanwhile
                return self._get(url, timeout)
            raise
        self.cookies.extract_cookies(response, request)
        return response, raw


def next_slot(now: float, last: int, rate: float, task: int, tasks: int) -> int:
    """The next send slot of ``task`` after its slot ``last``.

    Slot ``n`` opens ``n / rate`` seconds after the epoch; each task has every ``tasks``-th one.
    """
    first = max(math.ceil(now * rate), last + 1)
    return first + (task - first) % tasks


def _fetch_batches(transport: Transport, rate: float | None, tasks: int, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, slot = TaskContext.get().partitionId() % tasks, 0
        for batch in batches:
            out = []
            for endpoint, key, url in zip(batch["endpoint"], batch["request_key"], batch["url"]):
                if rate:
                    slot = next_slot(time.time(), slot, rate, task, tasks)
                    time.sleep(max(0.0, slot / rate - time.time()))
                fetched_at = dt.datetime.now(dt.timezone.utc)
                try:
                    got = transport(url, timeout)
                    row = {
                        "status": got.get("status"),
                        "content_type": got.get("content_type"),
                        "headers": got.get("headers") or {},
                        "body": got.get("body"),
                        "error": None,
                    }
                except Exception as err:  # a connection error is a landed outcome too
                    row = {"status": None, "content_type": None, "headers": {}, "body": None, "error": f"{type(err).__name__}: {err}"}
                row.update(endpoint=endpoint, request_key=key, url=url, fetched_at=fetched_at)
                out.append(row)
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return run


def fetch_responses(
    requests: DataFrame,
    transport: Transport | None = None,
    requests_per_second: float | None = 20.0,
    timeout: float = 30.0,
    parallelism: int = 4,
    first_id: int = 0,
) -> DataFrame:
    """Fetch ``requests`` (``endpoint, request_key, url``) and return one
    response row per request, with ``response_id`` numbered from ``first_id``.

    ``parallelism`` tasks fetch at once and together send at most
    ``requests_per_second`` (None: as fast as answers come).
    """
    rows = requests.select("endpoint", "request_key", "url").repartition(parallelism, "request_key")
    fetch = _fetch_batches(transport or HttpSession(), requests_per_second, parallelism, timeout)
    numbered = rows.mapInPandas(fetch, RESPONSE_SCHEMA).withColumn("response_id", F.monotonically_increasing_id() + F.lit(first_id))
    return numbered.select(
        "response_id", "endpoint", "request_key", "url", "status", "content_type", "headers", "body", "error", "fetched_at"
    )
