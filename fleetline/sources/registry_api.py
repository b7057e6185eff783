"""Distributed scans of the registry's REST API as Spark data sources.

``registry_vehicles``: one input partition per (region, date window); each executor task
requests the first page with the query parameters, then follows ``links.next`` until it
is missing or empty (an empty page in the middle does not stop it) and yields one row
per record, the record kept as raw JSON text. An HTTP error after the retries, or an
envelope without a ``data`` key, fails the task (and so the scan); ``data: null`` is an
empty page. Long ranges are split into windows of ``window_days`` so a slice stays small
and many tasks fetch in parallel; ``coalesce(n)`` on the result caps concurrent requests.

Read as a stream, ``registry_vehicles`` takes dates as offsets: each micro-batch fetches the dates that have
settled since the last, and a restarted stream goes on where its checkpoint says.

``registry_dictionaries``: one partition per dictionary, one row per fetched document.

Records are landed as NDJSON (``sinks.bronze.write_lines``) and everything else reads
the landed files, so the API is fetched once even when later jobs are retried.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from urllib import error, parse, request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from fleetline.functions.shipping import ship_by_value

Fetch = Callable[[str, dict | None], tuple[int, str]]

# HTTP statuses retried by the default client, and its retry schedule.
RETRY_STATUSES = (429, 500, 502, 503, 504)
RETRIES = 5
BACKOFF_SECONDS = 0.5
CONNECT_TIMEOUT_SECONDS = 5
READ_TIMEOUT_SECONDS = 20
PAGE_SIZE = 500


class RegistryError(RuntimeError):
    """The registry answered with an error or an envelope that cannot be loaded."""


def http_fetch(url: str, params: dict | None) -> tuple[int, str]:
    """GET with retries on 429/5xx and exponential back-off; returns (status, body)."""
    full = url if not params else f"{url}{'&' if '?' in url else '?'}{parse.urlencode(params)}"
    for attempt in range(RETRIES + 1):
        try:
            with request.urlopen(full, timeout=CONNECT_TIMEOUT_SECONDS + READ_TIMEOUT_SECONDS) as resp:
                return resp.status, resp.read().decode("utf-8")
        except error.HTTPError as exc:
            if exc.code not in RETRY_STATUSES or attempt == RETRIES:
                return exc.code, exc.read().decode("utf-8", "replace")
        except error.URLError:
            if attempt == RETRIES:
                raise
        time.sleep(BACKOFF_SECONDS * (2**attempt))
    raise RegistryError(f"no answer from {url}")


def _envelope(status: int, body: str, url: str) -> dict:
    if status != 200:
        raise RegistryError(f"HTTP {status} from {url}")
    doc = json.loads(body)
    if not isinstance(doc, dict) or "data" not in doc:
        raise RegistryError(f"response without a data key from {url}")
    return doc


def iter_records(fetch: Fetch, base_url: str, params: dict) -> Iterator[tuple[int, int, dict]]:
    """(page_no, record_no, record) of one slice, following next links page by page."""
    url, query, page_no = base_url, params, 0
    while url:
        page_no += 1
        doc = _envelope(*fetch(url, query), url)
        for record_no, record in enumerate(doc.get("data") or []):
            yield page_no, record_no, record
        url = (doc.get("links") or {}).get("next") or None
        query = None


def windows(date_from: dt.date, date_to: dt.date, days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive inclusive windows of at most ``days`` dates covering [from, to]."""
    if date_from > date_to:
        raise ValueError(f"date range starts after it ends: {date_from} > {date_to}")
    out, start = [], date_from
    while start <= date_to:
        end = min(start + dt.timedelta(days=days - 1), date_to)
        out.append((start, end))
        start = end + dt.timedelta(days=1)
    return out


class VehicleSlice(InputPartition):
    def __init__(self, region: str, date_from: dt.date, date_to: dt.date):
        super().__init__((region, date_from.isoformat(), date_to.isoformat()))
        self.region, self.date_from, self.date_to = region, date_from, date_to


class VehicleReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.options = options
        self.fetch = fetch

    def partitions(self) -> list[InputPartition]:
        return self.between(dt.date.fromisoformat(self.options["date_from"]), dt.date.fromisoformat(self.options["date_to"]))

    def between(self, lo: dt.date, hi: dt.date) -> list[InputPartition]:
        """The slices of all regions between two dates, both included."""
        regions = [r.strip() for r in self.options["regions"].split(",") if r.strip()]
        days = int(self.options.get("window_days", "4"))
        return [VehicleSlice(r, a, b) for r in regions for a, b in windows(lo, hi, days)]

    def read(self, partition: VehicleSlice):
        params = {
            "wojewodztwo": partition.region,
            "data-od": partition.date_from.strftime("%Y%m%d"),
            "data-do": partition.date_to.strftime("%Y%m%d"),
            "pokaz-wszystkie-pola": self.options.get("all_fields", "true"),
            "tylko-zarejestrowane": self.options.get("registered_only", "false"),
            "limit": self.options.get("page_size", str(PAGE_SIZE)),
        }
        for page_no, record_no, record in iter_records(self.fetch, self.options["base_url"], params):
            rid = record.get("id") if isinstance(record, dict) else None
            yield (
                partition.region,
                partition.date_from,
                partition.date_to,
                page_no,
                record_no,
                json.dumps(record, ensure_ascii=False, separators=(",", ":")),
                None if rid is None else str(rid),
            )


class VehicleStreamReader(DataSourceStreamReader):
    """The same slices as a stream; an offset is the first date not fetched yet.

    A date is fetched once it lies ``settle_days`` back (7, as in the daily run), by when late entries have come in,
    or at once if the option ``date_to`` names an end.
    """

    def __init__(self, options: dict, fetch: Fetch):
        self.slices = VehicleReader(options, fetch)
        self.options = options

    def initialOffset(self) -> dict:
        return {"date": self.options["date_from"]}

    def latestOffset(self) -> dict:
        end = self.options.get("date_to")
        last = dt.date.fromisoformat(end) if end else dt.date.today() - dt.timedelta(days=int(self.options.get("settle_days", "7")))
        return {"date": max(self.options["date_from"], (last + dt.timedelta(days=1)).isoformat())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if start["date"] >= end["date"]:
            return []
        last = dt.date.fromisoformat(end["date"]) - dt.timedelta(days=1)
        return self.slices.between(dt.date.fromisoformat(start["date"]), last)

    def read(self, partition: VehicleSlice):
        return self.slices.read(partition)


class DictionaryPart(InputPartition):
    def __init__(self, name: str):
        super().__init__(name)
        self.name = name


class DictionaryReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.options = options
        self.fetch = fetch

    def partitions(self) -> list[InputPartition]:
        return [DictionaryPart(n.strip()) for n in self.options["dictionaries"].split(",") if n.strip()]

    def read(self, partition: DictionaryPart):
        url = f"{self.options['base_url'].rstrip('/')}/{partition.name}"
        status, body = self.fetch(url, None)
        _envelope(status, body, url)
        yield (partition.name, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)


def vehicle_source(fetch: Fetch = http_fetch) -> type[DataSource]:
    """The ``registry_vehicles`` source class using ``fetch`` for HTTP (injectable)."""

    class RegistryVehicles(DataSource):
        @classmethod
        def name(cls) -> str:
            return "registry_vehicles"

        def schema(self) -> str:
            return "region_arg string, window_from date, window_to date, page_no int, record_no int, line string, id string"

        def reader(self, schema):
            return VehicleReader(self.options, fetch)

        def streamReader(self, schema):
            return VehicleStreamReader(self.options, fetch)

    return RegistryVehicles


def dictionary_source(fetch: Fetch = http_fetch) -> type[DataSource]:
    """The ``registry_dictionaries`` source class using ``fetch`` for HTTP (injectable)."""

    class RegistryDictionaries(DataSource):
        @classmethod
        def name(cls) -> str:
            return "registry_dictionaries"

        def schema(self) -> str:
            return "dictionary string, fetched_at timestamp, doc string"

        def reader(self, schema):
            return DictionaryReader(self.options, fetch)

    return RegistryDictionaries


def register_sources(spark: SparkSession, fetch: Fetch = http_fetch) -> None:
    """Make ``registry_vehicles`` and ``registry_dictionaries`` available to ``spark.read``."""
    spark.dataSource.register(vehicle_source(fetch))
    spark.dataSource.register(dictionary_source(fetch))


ship_by_value(__name__)
