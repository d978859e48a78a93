"""Drop lines that most pages of a site repeat: menus, notices, footers.

For each host, the number of pages with a line is divided by the number of pages
of the host; lines above a ratio are boilerplate there.  The same line may stay on
another site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of a page without text of their own.
_SILENT = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
#: Tags that end a line of text; other tags are taken out.
_BREAKS = r"(?i)<(br|/?(p|div|li|ul|ol|nav|article|section|header|footer|main|aside|h[1-6]|tr|table|pre|blockquote|form))\b[^>]*>"
_TAG = r"<[^>]*>"
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def visible_lines(html) -> F.Column:
    """The non-empty lines of a page's text, trimmed, in order."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _SILENT, " "), _BREAKS, "\n"), _TAG, "")
    for mark, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(mark), F.lit(char))
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))
    return F.filter(lines, lambda x: x != "")


def drop_site_lines(pages: DataFrame, most: float = 0.1, pages_at_least: int = 2, key: str = "page_id", url: str = "url",
                    html: str = "html") -> DataFrame:
    """Take the lines out of each page that stand on more than ``most`` of its host's pages.

    Returns (key, host, text, n_lines, n_dropped), one row per row of ``pages``.
    A line must stand on ``pages_at_least`` pages, not all of the same lines: a page that is
    there twice says nothing about its site.  Pages without a host (null or broken URLs) count as one
    site of their own kind, host null, and keep theirs too.  A null page has no lines and an
    empty text.  A line counts once per page, however often it stands there.  Repeated
    rows count as pages.  Other columns are not read.
    """
    host = F.lower(F.nullif(F.regexp_extract(url, _HOST, 1), F.lit("")))
    rows = pages.select(F.col(key).alias("id"), host.alias("host"), F.coalesce(visible_lines(F.col(html)), F.array().cast("array<string>")).alias("lines"))
    rows = rows.withColumn("row", F.xxhash64("id", "host", "lines")).checkpoint()
    totals = rows.where("host is not null").groupBy("host").agg(F.count("*").alias("pages"))
    marks = rows.where("host is not null").select("row", "host", F.xxhash64("lines").alias("page"), F.explode(F.array_distinct("lines")).alias("line"))
    marks = marks.select("row", "host", "page", F.xxhash64("line").alias("line"))
    counts = marks.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("page").alias("low"), F.max("page").alias("high"))
    counts = counts.where((F.col("n") >= pages_at_least) & (F.col("low") < F.col("high"))).select("host", "line", "n")
    common = counts.join(totals, "host").where(F.col("n") > most * F.col("pages")).select("host", "line").checkpoint()
    # Each page gets its own boilerplate lines; grouping the common lines by host would gather a site in one row.
    dropped = marks.join(common, ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("drop"))
    return _without(rows.join(dropped, "row", "left")).withColumnRenamed("id", key)


def _without(rows: DataFrame) -> DataFrame:
    drop = F.coalesce("drop", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda x: ~F.array_contains(drop, F.xxhash64(x)))
    return rows.withColumn("kept", kept).select(
        "id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"))
