"""Reading the service's REST API as a Spark data source.

``sluice_feed`` fetches on executors: a paged feed is split into time slices, one input
partition each, and every partition pages through its slice on its own (``rows``/``skip``
with ``startDate``/``endDate``), stopping at the first empty page. A snapshot feed is one
partition per URL. Each request is retried on any non-200 status, on a transport error
or on a body of the wrong shape, up to ``attempts`` times; when attempts run out the
task fails (and Spark retries or fails the job) instead of silently landing a partial
page. Rows are ``(payload, fetched_at)``: each record as JSON text and when its response
arrived.

Options: ``url``, ``mode`` (``paged`` or ``snapshot``), ``windows`` (``start/end`` pairs
separated by ``,``) or ``start``, ``end`` and ``slices``, ``page_size`` (50),
``records_path`` (``result``; empty for a top-level array), ``attempts`` (5),
``page_pause`` and ``retry_pause`` (seconds), ``token`` (bearer) and ``timeout`` (seconds).
A subclass of ``FeedSource`` can name another ``transport``.
"""

from __future__ import annotations

import json
import time
from datetime import datetime, timedelta, timezone
from http.client import HTTPException

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

API_TIME = "%Y-%m-%dT%H:%M:%S"
SCHEMA = "payload string, fetched_at timestamp"


class Window(InputPartition):
    def __init__(self, start: str | None, end: str | None, url: str):
        self.start, self.end, self.url = start, end, url


class HttpTransport:
    """GET with query parameters and an optional bearer token."""

    def __init__(self, options: dict):
        self.token = options.get("token")
        self.timeout = float(options.get("timeout", "60"))

    def get(self, url: str, params: dict) -> tuple[int, str]:
        from urllib.error import HTTPError
        from urllib.parse import urlencode
        from urllib.request import Request, urlopen

        full = f"{url}?{urlencode(params)}" if params else url
        headers = {"Authorization": f"Bearer {self.token}"} if self.token else {}
        try:
            with urlopen(Request(full, headers=headers), timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def _records(body: str, records_path: str | None):
    doc = json.loads(body)
    if not records_path:
        if not isinstance(doc, list):
            raise ValueError("expected a JSON array")
        return doc
    if not isinstance(doc, dict):
        raise ValueError("expected a JSON object")
    found = doc.get(records_path, [])
    if not isinstance(found, list):
        raise ValueError(f"expected an array under {records_path!r}")
    return found


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, transport: type = HttpTransport):
        self.options = dict(options)
        self.transport = transport

    def partitions(self):
        o = self.options
        url = o.get("url", "")
        if o.get("mode", "paged") == "snapshot":
            return [Window(None, None, u) for u in url.split(",")]
        if o.get("windows"):
            pairs = [w.split("/") for w in o["windows"].split(",") if w]
            return [Window(s, e, url) for s, e in pairs]
        start = datetime.strptime(o["start"], API_TIME)
        end = datetime.strptime(o["end"], API_TIME)
        slices = max(1, int(o.get("slices", "1")))
        step = (end - start) / slices
        bounds = [start + step * i for i in range(slices)] + [end]
        return [
            Window(bounds[i].strftime(API_TIME), bounds[i + 1].strftime(API_TIME), url) for i in range(slices)
        ]

    def _fetch(self, transport, url: str, params: dict, records_path: str | None):
        attempts = int(self.options.get("attempts", "5"))
        pause = float(self.options.get("retry_pause", "2"))
        last = None
        for attempt in range(1, attempts + 1):
            try:
                status, body = transport.get(url, params)
                if status == 200:
                    return _records(body, records_path), datetime.now(timezone.utc)
                last = f"status {status}"
            except (OSError, ValueError, HTTPException) as err:
                last = repr(err)
            if attempt < attempts and pause:
                time.sleep(pause)
        raise RuntimeError(f"giving up on {url} {params} after {attempts} attempts: {last}")

    def read(self, partition: Window):
        transport = self.transport(self.options)
        records_path = self.options.get("records_path", "result") or None
        if partition.start is None:
            records, fetched = self._fetch(transport, partition.url, {}, records_path)
            for record in records:
                yield json.dumps(record), fetched
            return
        size = int(self.options.get("page_size", "50"))
        page_pause = float(self.options.get("page_pause", "0.2"))
        skip = 0
        while True:
            params = {"rows": size, "skip": skip, "startDate": partition.start, "endDate": partition.end}
            records, fetched = self._fetch(transport, partition.url, params, records_path)
            if not records:
                return
            for record in records:
                yield json.dumps(record), fetched
            skip += size
            if page_pause:
                time.sleep(page_pause)


class FeedSource(DataSource):
    """The service's REST API as a batch source (see module docstring for options)."""

    transport = HttpTransport

    @classmethod
    def name(cls) -> str:
        return "sluice_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options, self.transport)


def overlapping_windows(start: datetime, end: datetime, slices: int, overlap: timedelta) -> str:
    """``windows`` option splitting [start, end] into slices that overlap by ``overlap``;
    repeats across slices are removed downstream by the latest-by staging."""
    step = (end - start) / slices
    out = []
    for i in range(slices):
        lo = max(start, start + step * i - overlap)
        hi = start + step * (i + 1) if i < slices - 1 else end
        out.append(f"{lo.strftime(API_TIME)}/{hi.strftime(API_TIME)}")
    return ",".join(out)
