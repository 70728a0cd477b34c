"""Page sequences that many visits share: the usual ways through a site."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.pages import is_page_view
from weblens.plans.visits import VISIT_GAP, fitting_requests, in_span, visit_spans
from weblens.sources.store import pinned

#: Visits with no more page views than this are always gathered into one row.
LONG = 1000
VISIT = ["host", "visit_no"]


def visit_path_patterns(lines: DataFrame, one_in: int = 100, least: int = 5, gap: int = VISIT_GAP, long: int = LONG) -> DataFrame:
    """Sequences of two or more pages that one in ``one_in`` visits contains, and ``least`` visits at least.

    A visit contains a sequence if it views the pages in that order; others may lie
    between, and a page may occur several times.  Visits without page views do not count.

    The sequences are mined from visits gathered into one row each.  The few longest visits, such as
    a crawler's that never ends, are left out of that: every sequence that could still
    be shared by enough visits is then looked up in them by joins.

    Columns: pages, visits.
    """
    requests = pinned(fitting_requests(lines, "host", "ts", "url", "bytes", "status"), "requests")
    spans = pinned(visit_spans(requests, gap).select("host", "span", "visit_no"), "visit-spans")
    place = F.struct("ts", "log_file", "byte_offset").alias("place")
    pages = requests.where(is_page_view()).withColumn("span", in_span(gap))
    views = pinned(pages.join(spans, ["host", "span"]).select(*VISIT, "url", place), "page-views")

    lengths = pinned(views.groupBy(*VISIT).agg(F.count("*").alias("length")), "visit-lengths")
    # Fewer visits are longer than this than a sequence needs, so each sequence also occurs in others.
    usual = lengths.agg(F.count("*").alias("visits"), F.percentile_approx("length", 1 - 0.5 / one_in).alias("length")).first()
    needed = max(least, -(-usual.visits // one_in))
    if usual.visits < needed:
        return lines.sparkSession.createDataFrame([], "pages array<string>, visits bigint")
    longest = lengths.where(F.col("length") > max(long, usual.length)).select(*VISIT)
    n_longest = longest.count()

    gathered = views.join(longest, VISIT, "left_anti").groupBy(*VISIT).agg(F.array_sort(F.collect_list(F.struct("place", "url"))).alias("path"))
    paths = gathered.select(F.transform("path", lambda view: F.array(view["url"])).alias("sequence"))
    share = (needed - n_longest - 0.5) / (usual.visits - n_longest)
    mined = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(pinned(paths, "paths"))
    found = mined.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("visits"))
    if n_longest:
        found = pinned(found, "sequences")
        also = visits_with(found.select("pages"), views.join(longest, VISIT, "left_semi"))
        found = found.join(also, "pages", "left").select("pages", (F.col("visits") + F.coalesce("more", F.lit(0))).alias("visits"))
    return found.where((F.size("pages") > 1) & (F.col("visits") >= needed))


def visits_with(sequences: DataFrame, views: DataFrame) -> DataFrame:
    """How many visits contain each sequence, for visits of any length.

    ``sequences`` also holds the beginnings of all its sequences.  For each visit it is enough to
    know the earliest view that completes a beginning; the next page is then looked for after it.

    Columns: pages, more.  Sequences that no visit contains have no row.
    """
    views = pinned(views, "views-of-long-visits")
    ends = sequences.select("pages", F.size("pages").alias("size"), F.element_at("pages", -1).alias("url"))
    first = views.groupBy(*VISIT, "url").agg(F.min("place").alias("done"))
    reached = pinned(first.join(ends.where("size = 1"), "url").select(*VISIT, "pages", "done"), "reached")
    counts = reached
    for size in range(2, (ends.agg(F.max("size")).first()[0] or 0) + 1):
        longer = ends.where(F.col("size") == size).withColumn("before", F.slice("pages", 1, size - 1))
        wanted = reached.withColumnRenamed("pages", "before").join(longer, "before")
        later = views.join(pinned(wanted, "wanted"), [*VISIT, "url"]).where(F.col("place") > F.col("done"))
        reached = pinned(later.groupBy(*VISIT, "pages").agg(F.min("place").alias("done")), "reached")
        counts = counts.unionByName(reached)
    return counts.groupBy("pages").agg(F.count("*").alias("more"))
