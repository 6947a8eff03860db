"""URL expressions: search request URLs and absolute article links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEARCH_ENDPOINT = "https://api.posts.example/2/tweets/search/recent"
# Fields requested with every search page, in the order the service expects.
SEARCH_FIELDS = ("&tweet.fields=context_annotations,created_at,lang,public_metrics"
                 "&expansions=author_id&user.fields=verified")
NEWS_SITE = "https://markets-daily.example"


def query_encode(query: Column) -> Column:
    """Percent-encode a search query: A-Z a-z 0-9 - _ . * kept, space as %20,
    every other UTF-8 byte as upper-case %XX."""
    return F.replace(F.url_encode(query), F.lit("+"), F.lit("%20"))


def search_url(query: Column, start_time: Column, page_size: Column,
               token: Column | None = None, endpoint: str = SEARCH_ENDPOINT,
               with_fields: bool = True) -> Column:
    """Request URL of one search page; ``token`` is the previous page's cursor.
    Without ``with_fields`` it is the request part only (see with_cursor)."""
    url = F.concat(F.lit(endpoint + "?query="), query_encode(query),
                   F.lit("&start_time="), start_time,
                   F.lit("&max_results="), page_size.cast("string"))
    if not with_fields:
        return url
    return with_cursor(url, token)


def with_cursor(base: Column, token: Column | None) -> Column:
    """Complete a request URL: the page cursor when there is one, then the
    fixed field list."""
    if token is not None:
        base = F.concat(base, F.when(token.isNotNull(), F.concat(F.lit("&pagination_token="), token))
                        .otherwise(F.lit("")))
    return F.concat(base, F.lit(SEARCH_FIELDS))


def absolute_link(href: Column, base: str = NEWS_SITE) -> Column:
    """Prefix the site's base URL, also to an already absolute href."""
    return F.concat(F.lit(base), href)


# Daily archive list pages: day serial 39448 is 2008-01-01, one more per day;
# the month is not zero-padded.
ARCHIVE_FIRST_DAY = "2008-01-01"
ARCHIVE_FIRST_SERIAL = 39448
ARCHIVE_TEMPLATE = "/archivelist/year-%d,month-%d,starttime-%d.cms"


def archive_serial(day: Column) -> Column:
    return F.datediff(day, F.lit(ARCHIVE_FIRST_DAY).cast("date")) + F.lit(ARCHIVE_FIRST_SERIAL)


def archive_url(day: Column, base: str = NEWS_SITE) -> Column:
    """URL of the archive list page of one day."""
    return F.format_string(base + ARCHIVE_TEMPLATE, F.year(day), F.month(day), archive_serial(day))
