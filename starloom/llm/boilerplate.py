"""Removing the lines that a site repeats on many of its pages, with built-in functions only.

A line is judged against its own site: a footer on every page of a small site goes, while the same
words quoted once elsewhere stay. Counting shuffles 64-bit hashes, combined per task first, so
neither a large site nor a frequent line gathers anywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import (
    count_at_most,
    null_safe_key,
    unique_column_name,
    with_struct_fields,
)
from starloom.operators.skew import lookup_join
from starloom.sources.scratch import Scratch, materialize

MAX_RATIO = 0.01
MIN_PAGES = 3

# An edited line is still recognised by this many characters at either of its ends.
_AFFIX_CHARS = 40


def url_host(url: Column | str) -> Column:
    """The lower-case host of a URL, or null, for tables that have no column of sites."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that more than ``max_ratio`` of its host's pages contain.

    A line must also be on ``min_pages`` pages, or a host with few pages would lose everything.
    Adds ``n_lines`` and ``n_dropped``. Lines end at a line feed, and compare without the spaces,
    tabs and carriage returns around them. Blank lines always stay, and so does one exactly at the
    ratio.

    Every row is a page, repeated or not, and counts once for a line however often it has it. Null
    is a host of its own. A null text has no lines and stays null; an empty one stays empty. Texts
    of any length are handled whole, and an empty table gives an empty one. Other columns stay,
    except those named like the added ones, which are replaced.

    By that rule a large group of copies loses all its prose. With ``spare_copies``, a host's pages
    with equal lines count as one, and a frequent line goes only if it stands beside text that is
    a page's own: on most of its pages, or on enough to be frequent by those alone.
    """
    site, hashes, kept = (
        unique_column_name(pages, name) for name in ("site", "hashes", "kept")
    )
    keyed = pages.withColumn(site, null_safe_key(host))
    texts = keyed.select(F.col(site).alias("site"), "text")
    find = _boilerplate_excluding_copies if spare_copies else _boilerplate_by_site
    repeated = find(texts, max_ratio, min_pages).toDF(site, hashes)

    def is_boilerplate(line_hash: Column) -> Column:
        return _sorted_array_contains(hashes, line_hash)

    def stays(line: Column) -> Column:
        return ~F.exists(F.array(_line_hash(line)), is_boilerplate)

    joined = lookup_join(keyed, repeated, site, "left")
    joined = with_struct_fields(
        joined, F.struct(F.filter(_split_lines(), stays).alias(kept))
    )
    line_feeds = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    cleaned = F.struct(
        F.array_join(kept, "\n").alias("text"),
        F.coalesce(line_feeds + 1, F.lit(0)).alias("n_lines"),
        F.coalesce(line_feeds + 1 - F.size(kept), F.lit(0)).alias("n_dropped"),
    )
    return with_struct_fields(joined.drop(site, hashes), cleaned).drop(kept)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))


def _sorted_array_contains(ascending: str, value: Column) -> Column:
    return F.get(ascending, count_at_most(F.col(ascending), value) - 1).eqNullSafe(
        value
    )


def _boilerplate_by_site(
    texts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Each site's sorted line hashes: at most its mean lines per page, divided by the ratio."""
    on_page = F.array_except(
        F.transform(_split_lines(), _line_hash), F.array(_line_hash(F.lit("")))
    )
    counts = texts.select("site", F.explode_outer(on_page).alias("line")).groupBy(
        "site", "line"
    )
    with Scratch() as scratch:
        counts, totals = scratch.keep_all(
            counts.agg(F.count("line").alias("pages")).filter(
                F.col("pages") >= max(min_pages, 1)
            ),
            texts.groupBy("site").agg(F.count("*").alias("site_pages")),
        )
        shares = lookup_join(counts, totals, "site")
        frequent = shares.filter(F.col("pages") / F.col("site_pages") > max_ratio)
        hashes = F.sort_array(F.collect_list("line")).alias("hashes")
        return materialize(frequent.groupBy("site").agg(hashes))


def _boilerplate_excluding_copies(
    texts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """As ``_boilerplate_by_site``, without the lines that only copies of a page make frequent."""

    def outline(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("whole"),
            F.xxhash64(F.left(line, F.lit(_AFFIX_CHARS))).alias("head"),
            F.xxhash64(F.right(line, F.lit(_AFFIX_CHARS))).alias("tail"),
            F.octet_length(line).alias("bytes"),
        )

    def is_frequent(count: str) -> Column:
        return (F.col(count) >= min_pages) & (
            F.col(count) / F.col("site_pages") > max_ratio
        )

    lines = F.transform(
        F.array_remove(F.transform(_split_lines(), _trim_line), ""), outline
    )
    with Scratch() as scratch:
        pages = scratch.keep(texts.select("site", lines.alias("lines")).distinct())
        totals = scratch.keep(
            pages.groupBy("site").agg(F.count("*").alias("site_pages"))
        )
        counts = scratch.keep(
            _with_original_content_flag(pages, totals, max_ratio, scratch)
            .select(
                "site", "own", F.explode(F.array_distinct("lines.whole")).alias("line")
            )
            .groupBy("site", "line")
            .agg(F.count("*").alias("pages"), F.count_if("own").alias("own_pages"))
            .filter(F.col("pages") >= min_pages)
        )
        beside_own = is_frequent("own_pages") | (
            2 * F.col("own_pages") > F.col("pages")
        )
        frequent = lookup_join(counts, totals, "site").filter(
            is_frequent("pages") & beside_own
        )
        hashes = F.sort_array(F.collect_list("line")).alias("hashes")
        return materialize(frequent.groupBy("site").agg(hashes))


def _with_original_content_flag(
    pages: DataFrame, totals: DataFrame, max_ratio: float, scratch: Scratch
) -> DataFrame:
    """Add ``own``: at least half of the page is in lines of which neither end recurs on its site.

    Ends recur from half the ratio on, so that edits do not hide a group that is just above it.
    """
    ends = pages.select(
        "site", F.explode(F.array_union("lines.head", "lines.tail")).alias("end")
    )
    counts = scratch.keep(ends.groupBy("site", "end").count().filter("count > 1"))
    shares = lookup_join(counts, totals, "site")
    recurring = shares.filter(F.col("count") / F.col("site_pages") > max_ratio / 2)
    by_site = recurring.groupBy("site").agg(
        F.sort_array(F.collect_list("end")).alias("ends")
    )

    def weigh(balance: Column, line: Column) -> Column:
        recurs = _sorted_array_contains("ends", line["head"]) | _sorted_array_contains(
            "ends", line["tail"]
        )
        return balance + F.when(recurs, -line["bytes"]).otherwise(line["bytes"])

    own = F.aggregate("lines", F.lit(0).cast("long"), weigh) >= 0
    joined = lookup_join(pages, scratch.keep(by_site), "site", "left")
    return with_struct_fields(joined, F.struct(own.alias("own"))).drop("ends")
