"""Removal of site boilerplate: lines that stand on a large share of a site's pages.

Menus, notices and slogans repeat across one site, so their frequency is
measured against that site's own number of pages.  Only hashes of lines are
shuffled; texts stay where they are read unless the boilerplate table is too
large for Spark to broadcast.
"""

from __future__ import annotations

import random
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.staging import stage

#: Share of a site's pages above which a line is boilerplate.
MAX_RATIO = 0.01
#: Share of the pages with a line that must have text of their own.
MIN_OWN = 0.1
#: Sketches of a line, and orders of its word pairs that make up one.
SKETCHES, ORDERS = 5, 3
#: Lines with fewer words have no near copies.
MIN_WORDS = 8


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _on_many(counted: DataFrame, totals: DataFrame, value: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Values that stand on many pages of a site: columns ``site`` and ``values``; ``counted`` has ``with_it`` pages each.

    A site has at most (values a page) / max_ratio of them, however many pages it has.
    """
    many = counted.where(F.col("with_it") >= min_pages).join(totals, "site").where(F.col("with_it") > max_ratio * F.col("pages"))
    return many.groupBy("site").agg(F.collect_set(value).alias("values"))


def _sketches(pairs: Column) -> Column:
    """Hashes of a line, some of which its near copies share: each joins the smallest word pair of several orders."""
    rng = random.Random(5)
    masks = [F.lit(rng.getrandbits(63)) for _ in range(SKETCHES * ORDERS)]
    smallest = [F.array_min(F.transform(pairs, partial(Column.bitwiseXOR, mask))) for mask in masks]
    return F.array(*(F.xxhash64(F.lit(i), *smallest[i::SKETCHES]) for i in range(SKETCHES)))


def _line_sketches(lines: Column) -> Column:
    """For each line its hash, its number of words and its sketches (none if it is short)."""
    words = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("line"), F.split(line, " ").alias("words")))
    pairs = F.transform(words, lambda x: F.struct(x["line"].alias("line"), F.size(x["words"]).alias("words"), F.zip_with(
        x["words"], F.slice(x["words"], 2, F.size(x["words"])), lambda a, b: F.xxhash64(a, b)).alias("pairs")))
    return F.transform(pairs, lambda x: F.struct(x["line"].alias("line"), x["words"].alias("words"), F.when(
        x["words"] >= MIN_WORDS, _sketches(x["pairs"])).otherwise(F.array().cast("array<bigint>")).alias("sketches")))


def boilerplate_lines(docs: DataFrame, site: str = "source", text_col: str = "text", max_ratio: float = MAX_RATIO,
                      min_pages: int = 3) -> DataFrame:
    """Hashes of each site's boilerplate lines: columns ``site`` and ``lines``.

    A line is boilerplate if it stands on more than ``max_ratio`` of the site's pages and on
    ``min_pages`` at least.  Pages with the same text count as one.  Lines are compared without
    surrounding blanks.

    A page stored many times with a few words changed would turn its own text into boilerplate.  So
    only pages with text of their own speak for a line: they, too, must exceed ``max_ratio`` and be
    ``MIN_OWN`` of the pages with the line.  Text of its own is what is left of a page without the lines
    on many pages, unless most of that is near copies of lines on many pages.
    """
    pages = docs.where(F.col(site).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(site).alias("site"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text"))
    totals = stage(pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages")), "site-pages")
    lines = (pages.select("site", "page", F.explode(_lines(F.col("text"))).alias("line"))
             .select("site", "page", _bare(F.col("line")).alias("line")).where("line != ''")
             .select("site", "page", F.xxhash64("line").alias("line")).distinct())
    frequent = stage(_on_many(lines.groupBy("site", "line").agg(F.count("*").alias("with_it")), totals, "line", max_ratio, min_pages).withColumnRenamed("values", "lines"), "frequent-lines")

    hashes = F.transform(_lines(F.col("text")), lambda line: F.xxhash64(_bare(line)))
    bare = F.filter(F.transform(_lines(F.col("text")), _bare), lambda line: line != "")
    holding = (pages.join(frequent, "site").where(F.arrays_overlap(hashes, "lines"))
               .select("site", "page", _line_sketches(bare).alias("parts"), F.col("lines").alias("frequent")))
    rest = F.filter("parts", lambda x: ~F.array_contains(F.col("frequent"), x["line"]))
    holding = stage(holding.select("site", "page", F.array_intersect("parts.line", "frequent").alias("found"), rest.alias("rest"), F.array_distinct(
        F.flatten("parts.sketches")).alias("sketches")).dropDuplicates(["site", "page"]), "pages-with-frequent-lines")

    shared = holding.select("site", F.explode("sketches").alias("sketch")).groupBy("site", "sketch").agg(F.count("*").alias("with_it"))
    shared = stage(_on_many(shared, totals, "sketch", max_ratio, min_pages), "frequent-sketches").withColumnRenamed("values", "shared")
    copied = F.coalesce(F.aggregate("rest", F.lit(0), lambda n, x: n + F.when(F.arrays_overlap(x["sketches"], F.col("shared")), x["words"]).otherwise(0)), F.lit(0))
    words = F.aggregate("rest", F.lit(0), lambda n, x: n + x["words"])
    judged = holding.join(shared, "site", "left").select("site", "found", ((words > 0) & (2 * copied <= words)).alias("own"))
    counted = (judged.select("site", "own", F.explode("found").alias("line")).groupBy("site", "line")
               .agg(F.count("*").alias("all"), F.count_if("own").alias("with_it")).where(F.col("with_it") >= MIN_OWN * F.col("all")))
    return _on_many(counted, totals, "line", max_ratio, min_pages).withColumnRenamed("values", "lines")


def drop_boilerplate(docs: DataFrame, site: str = "source", text_col: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = 3, dropped_col: str = "lines_dropped") -> DataFrame:
    """``docs`` with boilerplate lines removed from its text, and how many were removed in ``dropped_col``.

    All rows and columns stay, repeated rows included.  A null text stays null, an empty one empty.  Pages
    without a site keep their lines.  Blank lines are kept.  An existing ``dropped_col`` is replaced.  Texts may
    have any length.  An empty table gives an empty one.
    """
    # Written out, the table has a known size, by which Spark chooses how to join it.
    found = stage(boilerplate_lines(docs, site, text_col, max_ratio, min_pages), "boilerplate")
    found = found.select(F.col("site").alias("_boilerplate_site"), F.col("lines").alias("_boilerplate_lines"))
    joined = docs.join(found, docs[site] == found["_boilerplate_site"], "left")
    lines = _lines(F.col(text_col))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_boilerplate_lines"), F.xxhash64(_bare(line))))
    joined = joined.withColumn("_boilerplate_kept", F.when(F.col("_boilerplate_lines").isNotNull(), kept))
    return joined.withColumns({
        dropped_col: F.coalesce(F.size(lines) - F.size(F.col("_boilerplate_kept")), F.lit(0)),
        text_col: F.coalesce(F.array_join("_boilerplate_kept", "\n"), F.col(text_col)),
    }).drop("_boilerplate_site", "_boilerplate_lines", "_boilerplate_kept")
