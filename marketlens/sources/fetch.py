"""Fetching URLs from executors and following search cursors.

A transport turns a DataFrame of requests (key columns plus ``url``) into
responses: (keys..., url, fetched_at, status, body, error). HttpTransport
makes live GET requests inside mapInPandas, paced per task so that all tasks
together stay under the caller's request rate; failures become rows with an
error text, never exceptions.

Fetching has side effects, so every fetch lands its responses in a table
before anything reads them: task retries and plan reuse then never repeat a
request that already succeeded.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
import urllib.error
import urllib.request
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.times import search_start_text
from marketlens.functions.urls import search_url, with_cursor
from marketlens.sources.search import is_usable, parse_body, resume_points
from marketlens.sources.tables import path_exists

RESPONSE_FIELDS = [
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
]
RETRY_STATUSES = (429, 500, 502, 503, 504)
FINAL_STATUSES = (401, 403, 404)


class HttpTransport:
    """Live GET requests from executors.

    ``requests_per_second`` is the budget of the whole job; each of the
    ``partitions`` tasks takes an equal share and sleeps between requests.
    A header value (such as a bearer token) is read on the executor from the
    environment variable ``auth_env``, so it never enters columns or plans.
    """

    def __init__(self, requests_per_second: float | None = None, timeout: float = 30.0,
                 partitions: int = 8, auth_env: str | None = None,
                 user_agent: str = "marketlens/0.1"):
        self.rate = requests_per_second
        self.timeout = timeout
        self.partitions = partitions
        self.auth_env = auth_env
        self.user_agent = user_agent

    def _headers(self) -> dict:
        headers = {"User-Agent": self.user_agent}
        if self.auth_env and os.environ.get(self.auth_env):
            headers["Authorization"] = f"Bearer {os.environ[self.auth_env]}"
        return headers

    def get(self, url: str) -> tuple:
        """(fetched_at, status, body, error) of one GET; never raises."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        try:
            req = urllib.request.Request(url, headers=self._headers())
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                # Non-HTTP URLs (file:) have no status; reaching the body is success.
                return now, resp.status or 200, resp.read(), None
        except urllib.error.HTTPError as exc:
            try:
                return now, exc.code, exc.read(), None
            except Exception as broken:
                return now, exc.code, None, f"{type(broken).__name__}: {broken}"
        except Exception as exc:
            return now, None, None, f"{type(exc).__name__}: {exc}"

    def _fetch_batches(self, batches):
        gap = (self.partitions / self.rate) if self.rate else 0.0
        last = 0.0
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                wait = last + gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                out.append(self.get(url))
            res = pd.DataFrame(out, columns=["fetched_at", "status", "body", "error"])
            yield pd.concat([pdf.reset_index(drop=True), res], axis=1)

    def fetch(self, requests: DataFrame) -> DataFrame:
        from marketlens.session import ship_package

        ship_package(requests.sparkSession)
        schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)
        return requests.repartition(self.partitions).mapInPandas(self._fetch_batches, schema)


def fetch_urls(requests: DataFrame, transport) -> DataFrame:
    """Responses for every request row (key columns and ``url``)."""
    return transport.fetch(requests)


# ---- search cursors ----------------------------------------------------------

FRONTIER = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("token", T.StringType()),
])


def unfinished_chains(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests whose cursor chain has not come to its last page, with the page
    and cursor to go on from; empty after a complete fetch."""
    return resume_points(requests, landed).where(~F.col("complete"))


def landed_search_schema() -> T.StructType:
    return T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()), T.StructField("round", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
        T.StructField("token", T.StringType()), T.StructField("base", T.StringType()),
    ])


def fetch_search_pages(spark: SparkSession, requests: DataFrame, transport,
                       landing_dir: str, max_rounds: int | None = None,
                       max_attempts: int = 5, resume: bool = False) -> DataFrame:
    """Follow every request's cursor chain, landing each response.

    All chains advance together, one round per page: the frontier is one row
    per chain (request, page, attempt, cursor), fetched as one distributed
    job and landed in ``<landing_dir>/round=<n>``; the next frontier is read
    back from what landed, never recomputed from the fetch. A usable page
    with a cursor moves its chain on; a retryable status, an unusable 200 or
    a failed fetch repeats the page (up to ``max_attempts``); a page without
    a cursor, a final status or nothing landed ends it. Chains have any length;
    ``max_rounds`` stops a run early on purpose. ``unfinished_chains`` tells which
    chains have pages left, after a stop or failed attempts. With ``resume`` a
    stopped run continues from the resume points of what already landed in
    ``landing_dir``.
    """
    # Each chain carries the request part of its URL (query, start, page
    # size), so rounds need no join with the requests table.
    base = search_url(F.col("query"), search_start_text(F.col("run_ts")), F.col("page_size"),
                      with_fields=False).alias("base")
    schema = landed_search_schema()
    first_round, earlier = 0, None
    if resume and path_exists(spark, landing_dir):
        earlier = spark.read.schema(schema).parquet(landing_dir)
        last = earlier.agg(F.max("round")).first()[0]
        first_round = 0 if last is None else last + 1
    if earlier is None or first_round == 0:
        frontier = requests.select("request_id", F.lit(1).alias("page_no"), F.lit(1).alias("attempt"),
                                   F.lit(None).cast("string").alias("token"), base)
    else:
        # Resume a stopped run: every chain that has not ended continues
        # after its last usable page.
        points = resume_points(requests, earlier)
        frontier = (points.where(~F.col("complete"))
                    .join(requests.select("request_id", base), "request_id")
                    .select("request_id", F.col("next_page").alias("page_no"), F.lit(1).alias("attempt"),
                            F.col("next_token").alias("token"), "base"))
    token = parse_body(F.col("body")).getField("meta").getField("next_token")
    usable = F.coalesce(is_usable(F.col("status"), F.col("body")), F.lit(False))
    retry_cond = (~usable & (F.col("attempt") < max_attempts)
                  & ((F.col("status").isin(*RETRY_STATUSES))
                     | (F.col("status").isNull() & (F.col("error") != F.lit("not landed")))
                     | (F.col("status") == 200)))
    # The size of the next frontier is counted while a round is written, so
    # each round is a single job.
    remaining = None
    for rnd in count(first_round):
        if max_rounds is not None and rnd >= first_round + max_rounds:
            break
        if remaining == 0 or (remaining is None and frontier.isEmpty()):
            break
        asks = frontier.select("request_id", "page_no", "attempt", "token", "base",
                               with_cursor(F.col("base"), F.col("token")).alias("url"))
        got = transport.fetch(asks).select(
            "request_id", "page_no", "attempt", "fetched_at", "status",
            F.col("body").cast("string").alias("body"), "error", "token", "base")
        size = Observation(f"next_frontier_{rnd}")
        got = got.observe(size, F.count_if((usable & token.isNotNull()) | retry_cond).alias("n"))
        round_dir = f"{landing_dir.rstrip('/')}/round={rnd}"
        # A round whose write broke off left a folder without rows; it is filled now.
        got.write.mode("append").parquet(round_dir)
        remaining = size.get.get("n", 0)
        landed = spark.read.parquet(round_dir)
        advance = (landed.where(usable).withColumn("_next", token).where(F.col("_next").isNotNull())
                   .select("request_id", (F.col("page_no") + 1).alias("page_no"),
                           F.lit(1).alias("attempt"), F.col("_next").alias("token"), "base"))
        retry = (landed.where(retry_cond)
                 .select("request_id", "page_no", (F.col("attempt") + 1).alias("attempt"), "token", "base"))
        # The frontier is read from this round's landed files, so its lineage
        # is already cut; nothing is fetched twice.
        frontier = advance.unionByName(retry)
    return spark.read.schema(schema).parquet(landing_dir).drop("token", "base")
