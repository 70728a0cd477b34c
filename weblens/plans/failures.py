"""Failed requests beside the pages that their visitors saw before and after them.

Both searches look for the nearest page view of the same host.  A host may send
a large share of all requests, so no task ever holds all of a host's requests:
time is cut into spans, a search first looks within its own span, and beyond
it asks a table with one page view per host and span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.pages import is_failure, is_page_view
from weblens.plans.visits import fitting_requests, in_span
from weblens.sources.store import pinned

#: Seconds in a span of the search for earlier pages.
SPAN = 60
#: Seconds within which a visitor who sees a page again has recovered from a failure.
RECOVERY = 10 * 60

FAILURE = ("log_file", "byte_offset", "host", "ts", "url", "status")


def page_views_and_failures(lines: DataFrame) -> DataFrame:
    """The requests of either kind, each file position once, as ``FAILURE`` and ``page`` (true for page views)."""
    requests = fitting_requests(lines, "host", "ts", "url", "status")
    return requests.where(is_page_view() | is_failure()).select(*FAILURE, is_page_view().alias("page"))


def last_page_before_error(lines: DataFrame) -> DataFrame:
    """Each failed request with the last page its host saw before, in any file and however long ago.

    A host's requests are ordered by time, then file and position.  Failures in
    a row share the page before the first of them.

    Columns: those of ``FAILURE``, page_url and page_ts (NULL if there was no page before).
    """
    requests = pinned(page_views_and_failures(lines).withColumn("span", in_span(SPAN)), "page-views-and-failures")
    page = F.when(F.col("page"), F.struct("ts", "log_file", "byte_offset", "url"))
    by_span = Window.partitionBy("host").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = requests.groupBy("host", "span").agg(F.max(page).alias("page"))
    earlier = spans.select("host", "span", F.last("page", ignorenulls=True).over(by_span).alias("earlier"))
    within = Window.partitionBy("host", "span").orderBy("ts", "log_file", "byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    failures = requests.withColumn("before", F.last(page, ignorenulls=True).over(within)).where(~F.col("page"))
    found = F.coalesce("before", "earlier")
    return failures.join(earlier, ["host", "span"]).select(*FAILURE, found["url"].alias("page_url"), found["ts"].alias("page_ts"))


def recoveries(requests: DataFrame, within: int = RECOVERY) -> DataFrame:
    """Each failure among ``requests`` with the next page its host saw, up to ``within`` seconds later.

    ``requests`` is as ``page_views_and_failures`` gives it.  The page is later by the
    clock; of several in the same second it is the one with the least URL.

    Columns: those of ``FAILURE``, page_ts and page_url (NULL if no page followed in time).
    """
    second = F.unix_seconds("ts")
    timed = requests.withColumns({"span": in_span(within), "ago": -second})
    page = F.when(F.col("page"), F.struct("ts", "url"))
    later = Window.partitionBy("host", "span").orderBy("ago").rangeBetween(Window.unboundedPreceding, -1)
    failures = timed.withColumn("after", F.min(page).over(later)).where(~F.col("page"))
    following = timed.where("page").groupBy("host", (F.col("span") - 1).alias("span")).agg(F.min(page).alias("following"))
    found = F.coalesce("after", "following")
    in_time = F.unix_seconds(found["ts"]) - second <= within
    return failures.join(following, ["host", "span"], "left").select(
        *FAILURE, F.when(in_time, found["ts"]).alias("page_ts"), F.when(in_time, found["url"]).alias("page_url")
    )
