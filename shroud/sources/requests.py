"""REST requests made of an address, query parameters and headers, with one outcome for each.

Executors send the requests of a table in parallel and repeat the ones that fail for the moment. A failed
request is a row like any other, so it neither stops nor changes the rest.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shroud.sources.rest import ParsedPages, http_get, is_temporary, parse_pages

#: What a request got in the end. ``request_id`` and ``page`` are for ``parse_pages``.
OUTCOME_SCHEMA = "url STRING, attempts INT, status INT, fetched_at TIMESTAMP, body STRING, request_id BIGINT, page INT"
#: Gives the status and body of the n-th attempt (from 1) at a request, or None if there is no further one.
Transport = Callable[[dict, dict[str, str], int], tuple[int | None, str] | None]


def query_parameters(url: Column) -> Column:
    """The ``name=value`` pairs after the first ``?`` as a map, as written; a repeated name keeps its last value."""
    query = F.when(F.contains(url, F.lit("?")), F.regexp_replace(url, r"^[^?]*\?", "")).otherwise("")
    pairs = F.transform(
        F.filter(F.split(query, "&"), lambda p: p != ""),
        lambda p: F.struct(F.substring_index(p, "=", 1).alias("k"), F.regexp_replace(p, "^[^=]*=?", "").alias("v")),
    )
    names = F.array_distinct(pairs["k"])
    last = F.transform(names, lambda n: F.element_at(F.filter(pairs, lambda p: p["k"] == n), -1)["v"])
    return F.map_from_arrays(names, last)


def requests_of(urls: DataFrame) -> DataFrame:
    """``url, address, params`` for each distinct ``url``."""
    return urls.select("url").distinct().select(
        "url", F.substring_index("url", "?", 1).alias("address"), query_parameters(F.col("url")).alias("params")
    )


def http_attempt(request: dict, headers: dict[str, str], attempt: int, timeout_s: float = 30.0) -> tuple[int | None, str]:
    """One GET over HTTP. Names and values of parameters are sent as they are."""
    query = "&".join(f"{k}={v}" for k, v in (request["params"] or []))
    status, _, body = http_get(request["address"] + (f"?{query}" if query else ""), timeout_s, headers)
    return status, body


def recorded_attempt(request: dict, headers: dict[str, str], attempt: int) -> tuple[int | None, str] | None:
    """The n-th of the answers recorded in the request's ``answers`` column."""
    answers = request["answers"] or []
    return (answers[attempt - 1]["status"], answers[attempt - 1]["body"]) if attempt <= len(answers) else None


def recorded_answers(log: DataFrame) -> DataFrame:
    """``url, answers`` from a log of earlier fetches, as far as a request that retries would see them.

    Only an answer that ends the request keeps its body, so a long row of failures stays small.
    """
    at = F.struct("fetched_at", "request_id")
    final = ~(F.col("status").isNull() | (F.col("status") == 429) | F.col("status").between(500, 599))
    ends = log.filter(final).groupBy(F.col("url").alias("__url")).agg(F.min(at).alias("__end"))
    seen = log.join(ends, F.col("url") == F.col("__url"), "left").filter(F.col("__end").isNull() | (at <= F.col("__end")))
    answer = F.struct("fetched_at", "request_id", "status", F.when(final, F.col("body")).alias("body"))
    return seen.groupBy("url").agg(F.array_sort(F.collect_list(answer)).alias("answers"))


def fetch_requests(
    requests: DataFrame,
    headers: dict[str, str] | None = None,
    transport: Transport = http_attempt,
    max_attempts: int | None = 5,
    backoff_s: float = 1.0,
) -> DataFrame:
    """Send every request (``url, address, params``) with the ``headers``; one outcome for each.

    Header values travel inside the function only: no column, plan or log holds them. Statuses 429 and 500 to
    599 are retried, as are addresses that can't be reached; these have no status. Spark may repeat a
    task, so requests must be safe to repeat; write the result before reading it twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = []
            for request in batch.to_pylist():
                attempts, status, body = 0, None, None
                while max_attempts is None or attempts < max_attempts:
                    answer = transport(request, headers or {}, attempts + 1)
                    if answer is None:
                        break
                    attempts, (status, body) = attempts + 1, answer
                    if not is_temporary(status):
                        break
                    if backoff_s and attempts != max_attempts:
                        time.sleep(backoff_s * attempts)
                outcomes.append((request["url"], attempts, status, dt.datetime.now(dt.timezone.utc), body, 0, None))
            types = [pa.string(), pa.int32(), pa.int32(), pa.timestamp("us", "UTC"), pa.string(), pa.int64(), pa.int32()]
            columns = zip(*outcomes) if outcomes else [()] * len(types)
            names = ["url", "attempts", "status", "fetched_at", "body", "request_id", "page"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return requests.mapInArrow(run, OUTCOME_SCHEMA)


def request_report(requests: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, ParsedPages]:
    """One row for each request, and the records of those that succeeded.

    ``n_records`` counts the records of a body with status 200, 0 if it can't be read; other requests have none.
    """
    pages = parse_pages(outcomes)
    report = (
        requests.select("url", "address", "params")
        .join(outcomes.select("url", "attempts", "status"), "url")
        .join(pages.pages.select("url", "n_records"), "url", "left")
    )
    return report.withColumn("n_records", F.col("n_records").cast("bigint")), pages
