"""REST pages: fetching them on executors and turning bodies into records.

Fetching is a Python Data Source (``format("rest_pages")``) with one input
partition per request, so executors fetch in parallel and a retried task simply
repeats idempotent GET requests. It yields rows shaped like a fetch log
(url, page, status, fetched_at, content_type, body).

Parsing is plain Spark over such a log: keep the latest status-200 fetch of
each url, read the body as a VARIANT and accept two shapes, a JSON list of
record objects or a JSON object of equal-length column arrays. Bodies that are
not JSON, have another shape or unequal arrays give no records and are listed
as rejected pages with a reason.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.request

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shroud.functions.parsing import ISO_TIMESTAMP, parse_timestamp
from shroud.functions.payload import NUMBER_KINDS

FETCH_LOG_SCHEMA = (
    "request_id BIGINT, url STRING, endpoint STRING, page INT, status INT, "
    "fetched_at TIMESTAMP, content_type STRING, body STRING"
)
RECORD_FIELDS = ["id", "timestamp", "value", "category", "is_active"]


# ---------------------------------------------------------------- fetching


def http_get(url: str, timeout_s: float, headers: dict[str, str] | None = None) -> tuple[int | None, str, str]:
    """One GET; returns (status, content type, body text). An address that can't be reached has no status.

    ``file://`` URLs are served too (status 200), which replays archived pages.
    """
    try:
        req = urllib.request.Request(url, method="GET", headers=headers or {})
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            status = getattr(resp, "status", None) or 200
            ctype = resp.headers.get("Content-Type", "") if resp.headers else ""
            return status, ctype, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Type", ""), err.read().decode("utf-8", "replace")
    except (OSError, ValueError) as err:
        return None, "", type(err).__name__


def is_temporary(status: int | None) -> bool:
    """Whether another attempt may succeed: no answer, too many requests, or an error of the server."""
    return status is None or status == 429 or 500 <= status <= 599


def _resolve(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class _PagePartition(InputPartition):
    def __init__(self, request_id: int, url: str, page: int):
        super().__init__(request_id)
        self.request_id = request_id
        self.url = url
        self.page = page


class RestPagesDataSource(DataSource):
    """``spark.read.format("rest_pages")`` with options:

    * ``urls``: JSON list of page urls (page numbers are their 1-based positions);
    * ``endpoint``: label stored with each row;
    * ``timeout_s``, ``retries``, ``backoff_s``: per-request limits;
    * ``fetcher``: ``module:function`` taking (url, timeout_s) and returning
      (status, content_type, body), importable on executors; defaults to HTTP GET.
    """

    @classmethod
    def name(cls) -> str:
        return "rest_pages"

    def schema(self) -> str:
        return FETCH_LOG_SCHEMA

    def reader(self, schema):
        return _RestPagesReader(self.options)


class _RestPagesReader(DataSourceReader):
    def __init__(self, options):
        self.urls = json.loads(options.get("urls", "[]"))
        self.endpoint = options.get("endpoint", "")
        self.timeout_s = float(options.get("timeout_s", "30"))
        self.retries = int(options.get("retries", "3"))
        self.backoff_s = float(options.get("backoff_s", "1"))
        self.fetcher = options.get("fetcher", "shroud.sources.rest:http_get")

    def partitions(self):
        return [_PagePartition(i, u, i + 1) for i, u in enumerate(self.urls)]

    def read(self, partition):
        fetch = _resolve(self.fetcher)
        attempt = 0
        while True:
            status, ctype, body = fetch(partition.url, self.timeout_s)
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield (partition.request_id * 100 + attempt, partition.url, self.endpoint,
                   partition.page, status, fetched, ctype, body)
            if is_temporary(status) and attempt < self.retries:
                attempt += 1
                time.sleep(self.backoff_s * attempt)
                continue
            return


def register(spark: SparkSession) -> None:
    spark.dataSource.register(RestPagesDataSource)


def read_rest_pages(
    spark: SparkSession,
    urls: list[str],
    endpoint: str = "",
    timeout_s: float = 30.0,
    retries: int = 3,
    fetcher: str | None = None,
) -> DataFrame:
    """Fetch every url on executors; returns the fetch log (retries included)."""
    register(spark)
    reader = (
        spark.read.format("rest_pages")
        .option("urls", json.dumps(list(urls)))
        .option("endpoint", endpoint)
        .option("timeout_s", str(timeout_s))
        .option("retries", str(retries))
    )
    if fetcher:
        reader = reader.option("fetcher", fetcher)
    return reader.load()


def read_rest(spark: SparkSession, urls: list[str], **kwargs) -> DataFrame:
    """Fetch pages and return their records (the batch source of an ``api`` spec)."""
    return parse_pages(read_rest_pages(spark, urls, **kwargs)).records


# ---------------------------------------------------------------- parsing


def latest_successful_fetches(log: DataFrame) -> DataFrame:
    """Per url, the status-200 fetch with the latest fetched_at (ties: larger request_id)."""
    ok = log.filter(F.col("status") == 200)
    best = F.max_by(
        F.struct("request_id", "page", "fetched_at", "body"), F.struct("fetched_at", "request_id")
    )
    return ok.groupBy("url").agg(best.alias("f")).select("url", "f.*")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _typed_record(fields: dict[str, Column]) -> list[Column]:
    def text(v):
        return F.when(_kind(v) == "STRING", v.cast("string"))

    return [
        text(fields["id"]).alias("id"),
        parse_timestamp(text(fields["timestamp"]), ISO_TIMESTAMP).alias("event_time"),
        F.when(_kind(fields["value"]).rlike(NUMBER_KINDS), fields["value"].cast("double")).alias("value"),
        text(fields["category"]).alias("category"),
        F.when(_kind(fields["is_active"]) == "BOOLEAN", fields["is_active"].cast("boolean")).alias("is_active"),
    ]


class ParsedPages:
    """Records of the latest successful fetches, plus the pages rejected and why."""

    def __init__(self, records: DataFrame, pages: DataFrame):
        self.records = records
        self.pages = pages

    @property
    def rejected(self) -> DataFrame:
        return self.pages.filter(F.col("reason").isNotNull())


def parse_pages(log: DataFrame) -> ParsedPages:
    latest = latest_successful_fetches(log)
    v = F.try_parse_json(F.col("body"))
    as_list = F.try_variant_get(F.col("v"), "$", "array<variant>")
    as_columns = F.try_variant_get(F.col("v"), "$", "map<string,array<variant>>")
    staged = latest.select("url", "page", "request_id", v.alias("v")).select(
        "*", as_list.alias("rows"), as_columns.alias("cols")
    )
    list_ok = F.col("rows").isNotNull() & F.forall(
        "rows", lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
    )
    sizes = F.array_distinct(F.transform(F.map_values("cols"), lambda a: F.size(a)))
    cols_ok = F.col("cols").isNotNull() & (F.size(sizes) <= 1)
    reason = (
        F.when(F.col("v").isNull(), F.lit("invalid_json"))
        .when(F.col("rows").isNotNull() & ~list_ok, F.lit("bad_shape"))
        .when(F.col("rows").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("cols").isNull(), F.lit("bad_shape"))
        .when(~cols_ok, F.lit("unequal_arrays"))
    )
    n_records = (
        F.when(reason.isNotNull(), F.lit(0))
        .when(F.col("rows").isNotNull(), F.size("rows"))
        .otherwise(F.coalesce(F.try_element_at(sizes, F.lit(1)), F.lit(0)))
    )
    pages = staged.select(
        "url", "page", "request_id", reason.alias("reason"), n_records.alias("n_records"), "rows", "cols"
    )

    from_list = (
        pages.filter(F.col("reason").isNull() & F.col("rows").isNotNull())
        .select("url", "page", F.posexplode("rows").alias("record_index", "e"))
        .select(
            "url",
            "page",
            F.col("record_index").cast("int").alias("record_index"),
            *_typed_record({f: F.variant_get(F.col("e"), f"$['{f}']", "variant") for f in RECORD_FIELDS}),
        )
    )
    def record_at(i: Column) -> Column:
        return F.struct(*(F.try_element_at(F.try_element_at("cols", F.lit(f)), i + 1).alias(f) for f in RECORD_FIELDS))

    indexes = F.sequence(F.lit(0), F.col("n_records") - 1)
    from_columns = (
        pages.filter(F.col("reason").isNull() & F.col("rows").isNull() & (F.col("n_records") > 0))
        .select("url", "page", F.posexplode(F.transform(indexes, record_at)).alias("record_index", "e"))
        .select(
            "url",
            "page",
            F.col("record_index").cast("int").alias("record_index"),
            *_typed_record({f: F.col(f"e.{f}") for f in RECORD_FIELDS}),
        )
    )
    records = from_list.unionByName(from_columns)
    return ParsedPages(records, pages.drop("rows", "cols"))


def fetch_log_summary(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Per url: fetches, their statuses in order, and records taken from the latest good fetch."""
    per_url = log.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("fetched_at", "request_id", "status"))),
            lambda s: s["status"],
        ).alias("statuses"),
    )
    return per_url.join(pages.select("url", "reason", "n_records"), "url", "left")
