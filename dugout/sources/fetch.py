"""Fetching documents from a remote service as a distributed Spark job.

A request table (one row per URL) is spread over tasks; each task issues its
requests with a small thread pool inside ``mapInPandas`` and returns one row
per request with the HTTP status, body and any raised error.  Failures become
rows, never task failures, so one bad request cannot fail the whole run.

Responses are side effects: a job must land them (write or checkpoint) before
deriving anything, so that Spark's lazy re-evaluation or a retried task never
repeats requests for rows that were already stored.

The transport is injected: a picklable factory returning a callable
``url -> (status, body, error)``.  ``http_transport`` is the plain-HTTP one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Response = tuple  # (status: int | None, body: str | None, error: str | None)
Transport = Callable[[str], Response]

RESPONSE_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
]


class HttpTransport:
    """GET a URL with a timeout; the status and text of any answer, or the raised error."""

    def __init__(self, timeout_seconds: float = 30.0):
        self.timeout_seconds = timeout_seconds

    def __call__(self, url: str) -> Response:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as answer:
                return answer.status, answer.read().decode("utf-8"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body, None
        except Exception as err:  # any transport failure becomes a row
            return None, None, f"{type(err).__name__}: {err}"


def http_transport() -> Transport:
    return HttpTransport()


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, generated in parallel from a range."""
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def fetch(requests: DataFrame, url_col: str, transport_factory: Callable[[], Transport],
          threads_per_task: int = 20, tasks: int | None = None) -> DataFrame:
    """Issue one request per row of ``requests``; add status, body, error and fetch time.

    ``tasks`` spreads the requests over that many tasks first (a round-robin
    repartition), which with ``threads_per_task`` bounds the load on the service.
    """
    schema = T.StructType(requests.schema.fields + RESPONSE_FIELDS)
    if tasks:
        requests = requests.repartition(tasks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for batch in batches:
                answers = list(pool.map(transport, batch[url_col].tolist()))
                now = pd.Timestamp.now(tz="UTC").tz_localize(None)
                out = batch.copy()
                out["http_status"] = pd.array([a[0] for a in answers], dtype="Int32")
                out["body"] = [a[1] for a in answers]
                out["fetch_error"] = [a[2] for a in answers]
                out["fetched_at"] = now
                yield out

    return requests.mapInPandas(run, schema)


def schedule_requests(dates: DataFrame, url_template: str) -> DataFrame:
    """(date, url) for each date; the template's ``{date}`` becomes ``yyyy-MM-dd``."""
    prefix, _, suffix = url_template.partition("{date}")
    return dates.select("date", F.concat(F.lit(prefix), F.date_format("date", "yyyy-MM-dd"),
                                         F.lit(suffix)).alias("url"))


def game_requests(index: DataFrame, url_template: str) -> DataFrame:
    """(request_date, game_pk, url) for each game index row; ``{game_pk}`` is replaced."""
    prefix, _, suffix = url_template.partition("{game_pk}")
    return index.select(F.col("Date").alias("request_date"), F.col("GamePk").alias("game_pk"),
                        F.concat(F.lit(prefix), F.col("GamePk").cast("string"),
                                 F.lit(suffix)).alias("url"))


def schedule_object_key(date_col: str = "date", circuit_col: str | None = None) -> F.Column:
    """``schedules/Y/M/D.json`` with unpadded month and day, below the circuit's folder if it has one."""
    d = F.col(date_col)
    day = F.format_string("%d/%d/%d.json", F.year(d), F.month(d), F.dayofmonth(d))
    return F.concat_ws("/", F.lit("schedules"), *([F.col(circuit_col)] if circuit_col else []), day)


def game_object_key(date_col: str = "request_date", pk_col: str = "game_pk") -> F.Column:
    """``games/YYYY/MM/DD/<pk>.json``."""
    return F.concat(F.lit("games/"), F.date_format(F.col(date_col), "yyyy/MM/dd"), F.lit("/"),
                    F.col(pk_col).cast("string"), F.lit(".json"))
