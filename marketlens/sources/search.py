"""Landed search responses: decoding, the usable page of each cursor position,
and quarantining responses that cannot be used.

A landed response row is (request_id, page_no, fetched_at, status, body). A row
is usable when its status is 200 and its body is a JSON object. The usable page
of a (request_id, page_no) is its earliest-fetched usable row, the smaller body
on equal fetch times; retried and twice-landed rows collapse onto it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schemas import SEARCH_BODY

PAGE_KEY = ["request_id", "page_no"]


def is_usable(status: Column, body: Column) -> Column:
    """Status 200 and a body that is one JSON object and nothing else; names may repeat.

    from_json tells strictly whether an object is sound but stops after it, so the
    body must also count as one element of an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    checked = F.from_json(body, "damaged string", {"columnNameOfCorruptRecord": "damaged", "allowSingleQuotes": "false"})
    return ((status == 200) & body.rlike(r"^[ \t\r\n]*\{") & alone
            & checked.isNotNull() & checked["damaged"].isNull())


def count_items(array: str) -> Column:
    """Length of an array column, 0 for null, whether or not ANSI mode is on."""
    return F.when(F.col(array).isNotNull(), F.size(array)).otherwise(0)


def parse_body(body: Column) -> Column:
    return F.from_json(body, SEARCH_BODY)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Every landed row with an ok flag, page counts and cursor, and the error
    text (the body unchanged) of rows that are not usable."""
    ok = F.coalesce(is_usable(F.col("status"), F.col("body")), F.lit(False))
    doc = parse_body(F.col("body"))
    return (
        responses
        .withColumn("ok", ok)
        .withColumn("_doc", F.when(F.col("ok"), doc))
        .select(
            "request_id", "page_no", "fetched_at", "status", "ok",
            F.when(F.col("ok"), count_items("_doc.data")).cast("int").alias("n_posts"),
            F.when(F.col("ok"), count_items("_doc.includes.users")).cast("int").alias("n_users"),
            F.col("_doc.meta.next_token").alias("next_token"),
            F.when(~F.col("ok"), F.col("body")).alias("error"),
        )
    )


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """The unusable rows of ``decode_responses`` as quarantined pages, with their bodies."""
    return decoded.where(~F.col("ok")).select(*PAGE_KEY, F.lit(1).cast("long").alias("n_rows"), "fetched_at", "status",
                                              F.col("error").alias("body"))


def usable_pages(responses: DataFrame) -> DataFrame:
    """One row per (request_id, page_no) that has a usable response:
    request_id, page_no, fetched_at, body and the parsed ``doc``.

    Validity is checked before the shuffle, so only usable bodies move; the
    chosen body is parsed once, after the aggregation. The aggregation groups
    retries of one cursor position, which are few, so it has no hot key.
    """
    first = (
        responses
        .where(is_usable(F.col("status"), F.col("body")))
        .groupBy(*PAGE_KEY)
        .agg(F.min(F.struct("fetched_at", "body")).alias("_first"))
    )
    return first.select(
        *PAGE_KEY,
        F.col("_first.fetched_at").alias("fetched_at"),
        F.col("_first.body").alias("body"),
        parse_body(F.col("_first.body")).alias("doc"),
    )


def quarantined_pages(responses: DataFrame) -> DataFrame:
    """Cursor positions with no usable row, with the status and body of their
    latest landed row, so that they can be fetched again."""
    usable_keys = usable_pages(responses).select(*PAGE_KEY)
    # Where no row is usable the unusable ones are all there is, so only they are shuffled.
    latest = (
        responses.where(~F.coalesce(is_usable(F.col("status"), F.col("body")), F.lit(False)))
        .groupBy(*PAGE_KEY)
        .agg(F.max(F.struct("fetched_at", "status", "body")).alias("_last"),
             F.count(F.lit(1)).alias("n_rows"))
    )
    return (latest.join(usable_keys, PAGE_KEY, "left_anti")
            .select(*PAGE_KEY, "n_rows",
                    F.col("_last.fetched_at").alias("fetched_at"),
                    F.col("_last.status").alias("status"),
                    F.col("_last.body").alias("body")))


def resume_points(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request: pages_ok (length of the usable cursor chain from page 1),
    complete (its last page has no cursor), and when not complete the page
    and cursor to fetch next.

    The chain length is min(first missing page - 1, first page without a
    cursor); both are aggregates, and the first missing page comes from an
    anti-join of each page with its successor, so no request is sorted in
    one task however long its chain.
    """
    req = requests.select("request_id")
    pages = usable_pages(responses).select(
        "request_id", "page_no", F.col("doc.meta.next_token").alias("token"))
    succ = pages.select("request_id", (F.col("page_no") - 1).alias("page_no"))
    gaps = (pages.where(F.col("page_no") >= 1)
            .join(succ, ["request_id", "page_no"], "left_anti")
            .select("request_id", (F.col("page_no") + 1).alias("missing")))
    has_first = pages.where(F.col("page_no") == 1).select("request_id", F.lit(True).alias("has_first"))
    first_gap = gaps.groupBy("request_id").agg(F.min("missing").alias("missing"))
    first_end = (pages.where(F.col("token").isNull() & (F.col("page_no") >= 1))
                 .groupBy("request_id").agg(F.min("page_no").alias("end_page")))
    chains = (req.join(has_first, "request_id", "left")
              .join(first_gap, "request_id", "left")
              .join(first_end, "request_id", "left"))
    started = F.coalesce(F.col("has_first"), F.lit(False))
    last_ok = F.col("missing") - 1
    ends_inside = F.col("end_page").isNotNull() & (F.col("end_page") <= last_ok)
    pages_ok = F.when(~started, F.lit(0)).otherwise(F.when(ends_inside, F.col("end_page")).otherwise(last_ok))
    chains = chains.select("request_id", pages_ok.cast("int").alias("pages_ok"),
                           F.coalesce(started & ends_inside, F.lit(False)).alias("complete"))
    tokens = pages.select("request_id", F.col("page_no").alias("pages_ok"), F.col("token").alias("_tok"))
    out = chains.join(tokens, ["request_id", "pages_ok"], "left")
    return out.select(
        "request_id", "pages_ok", "complete",
        F.when(~F.col("complete"), F.col("pages_ok") + 1).cast("int").alias("next_page"),
        F.when(~F.col("complete"), F.col("_tok")).alias("next_token"))
