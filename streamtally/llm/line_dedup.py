"""Removes boilerplate lines: lines that a large share of one site's pages carry.

A line is judged within its site only. Its frequency is the number of the
site's pages that contain it, divided by the number of the site's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import reliable

MAX_RATIO = 0.1
MIN_PAGES = 2
BROADCAST_LINES = 500_000

# Elements whose content is no text, and elements that start a new line.
HIDDEN_HTML = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
BLOCK_TAGS = (r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head"
              r"|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
ANY_TAG = r"<[a-zA-Z/!][^>]*>"
# Usual entities and their characters; the ampersand comes last, so that none is decoded twice.
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&#39;": "'", "&amp;": "&"}
BLANKS = " \t\x0b\f\r"


def host_of(url: Column) -> Column:
    """The lower-case host name of a web address, null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _decoded(text: Column) -> Column:
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line for each block element, without blanks at its ends and empty lines."""
    shown = F.regexp_replace(F.regexp_replace(html, HIDDEN_HTML, ""), BLOCK_TAGS, "\n")
    text = F.regexp_replace(shown, ANY_TAG, "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(
        F.when(F.contains(line, F.lit("&")), _decoded(line)).otherwise(line), F.lit(BLANKS)))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def _line_keys(text: Column) -> Column:
    """A hash for each line of the text, blanks at its ends left out; null for an empty line."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(
        F.trim(line) != "", F.xxhash64(F.trim(line))))


def frequent_lines(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO,
                   min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of lines on more than ``max_ratio`` of its pages.

    Returns ``site`` and ``_lines_out``, an array. A line counts once for each
    page and must be on ``min_pages`` pages at least, so that a line on a single
    page is never boilerplate. The array holds at most (mean lines per page) /
    ``max_ratio`` hashes, whatever the number of pages.
    """
    lines = pages.select(F.col(site).alias("_site"), F.explode(F.array_distinct(_line_keys(F.col(text)))).alias("_line"))
    counts = lines.filter(F.col("_line").isNotNull()).groupBy("_site", "_line").count()
    # Counted on their own, the pages need no text, so lines are cut and hashed once.
    totals = pages.groupBy(F.col(site).alias("_total_site")).agg(F.count(F.lit(1)).alias("_pages"))
    found = counts.filter(F.col("count") >= min_pages)
    return (found.join(totals, F.col("_site").eqNullSafe(F.col("_total_site")))
            .filter(F.col("count") > max_ratio * F.col("_pages"))
            .groupBy("_site").agg(F.collect_list("_line").alias("_lines_out")))


def drop_frequent_lines(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages with boilerplate lines cut from ``text``; adds ``lines`` and ``lines_dropped``.

    Every page stays, also one that loses all its lines (its text is then
    empty). Kept lines keep their order and blanks, and empty lines stay. Pages
    without a site count as one site. A null text stays null, with no lines, and
    its page counts for the site. Repeated pages count as often as they appear.
    """
    boilerplate = reliable(frequent_lines(pages, site, text, max_ratio, min_pages))
    size = boilerplate.agg(F.sum(F.size("_lines_out") + 1)).first()[0] or 0
    if size <= BROADCAST_LINES:  # a few MB; otherwise the pages move to their site's lines
        boilerplate = F.broadcast(boilerplate)
    lines = F.split(F.col(text), "\n")
    kept = F.when(F.col("_lines_out").isNull(), F.col("_lines")).otherwise(F.filter(
        F.col("_lines"), lambda line: ~F.coalesce(
            F.array_contains(F.col("_lines_out"), F.xxhash64(F.trim(line))), F.lit(False))))
    return (pages.withColumn("_lines", lines)
            .join(boilerplate, F.col(site).eqNullSafe(F.col("_site")), "left")
            .withColumn("_kept", kept)
            .withColumn(text, F.array_join("_kept", "\n"))
            .withColumn("lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("lines_dropped", F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)))
            .drop("_lines", "_kept", "_site", "_lines_out"))
