"""Lines that a site repeats on many of its pages, dropped by their frequency relative to the site.

For each host, the pages that hold a line are counted and divided by the host's pages; lines above a
ratio are boilerplate. A page's lines stay in order and the page itself never moves apart: the host's
boilerplate hashes come to it. A host has at most (distinct lines per page) / ratio of them, whatever its
number of pages. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

MAX_RATIO = 0.1
#: Pages that must hold a line before it can be boilerplate, so that small sites keep their texts.
MIN_PAGES = 5
#: On smaller sites, a line on at least so many pages and this share of them is boilerplate as well.
FEW_PAGES, NEARLY_ALL = 3, 0.9
#: Boilerplate lines of all hosts, 8 bytes each, that are sent to every task. If there are more, pages and lines meet
#: by host, and one host's pages are spread over so many tasks.
LINES_TO_SEND, HOST_PARTS = 2_000_000, 1024

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
_BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|section|header|footer|main|aside|blockquote|pre|title)\b[^>]*>"


def host_of(url: str) -> Column:
    """Lower-case host of a URL; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def visible_lines(html: str) -> Column:
    """The lines of text that a page shows, trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), _UNSEEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), r"<[^>]+>", "")
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda x: F.trim(x)), lambda x: x != "")


def drop_boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` (``host``, ``lines``) with boilerplate lines removed and their number in ``dropped``.

    A line counts once per page, however often the page repeats it, and pages with the same lines count as one, so
    copies of an article don't turn its text into boilerplate. Null hosts share the empty host, and null ``lines``
    become an empty list. Other columns are kept.
    """
    whole = pages.withColumns({"host": F.coalesce("host", F.lit("")), "lines": F.coalesce("lines", F.array().cast("array<string>"))})
    rows, _ = saved(whole, "page-lines")  # read twice
    hashed = rows.select("host", F.xxhash64("lines").alias("page"), F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x))).alias("keys"))
    different = hashed.groupBy("host", "page").agg(F.first("keys").alias("keys"))
    counted = different.select("host", F.explode(F.concat("keys", F.array(F.lit(None).cast("long")))).alias("line"))
    counted = counted.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))  # the null line is on every page
    totals = counted.filter("line is null").select("host", F.col("n").alias("_pages"))
    least = min(min_pages, FEW_PAGES)
    often = (F.col("n") >= min_pages) | (F.col("n") >= NEARLY_ALL * F.col("_pages"))
    common = counted.filter((F.col("n") >= least) & F.col("line").isNotNull()).join(totals, "host").filter(often & (F.col("n") > max_ratio * F.col("_pages")))
    common, _ = saved(common.select("host", "line"), "common-lines")
    known = common.groupBy("host").agg(F.collect_list("line").alias("_common"))
    if common.count() <= LINES_TO_SEND:
        joined = rows.join(F.broadcast(known), "host", "left")
    else:
        known = known.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        joined = rows.withColumn("_part", F.pmod(F.hash("lines"), F.lit(HOST_PARTS))).join(known, ["host", "_part"], "left").drop("_part")
    kept = F.when(F.col("_common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains(F.col("_common"), F.xxhash64(x))))
    cleaned = joined.withColumn("_kept", kept).withColumn("dropped", F.size("lines") - F.size("_kept"))
    return cleaned.withColumn("lines", F.col("_kept")).drop("_common", "_kept")
