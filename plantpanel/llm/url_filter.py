"""Allow and block lists for URLs, applied as an equi-join.

A rule is a host and the beginning of a path.  It fits that host and its
subdomains.  Every URL is expanded into the (host suffix, path prefix) pairs
that rules could name: only suffixes with as many labels and prefixes with as
many characters as some rule has.  The pairs meet the rules on a short hash
prefix; the full digest then confirms each hit.  The longest rule wins, and of
equally long ones that with the longer host; ``block`` wins over ``allow`` for
the same host and path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _short(digest: Column) -> Column:
    """The digest's first 32 bits, as the join key."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def filter_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` (action, host, path).

    Returns page_id, url, host, path, rule (host and path of the winning rule,
    else null) and verdict (its action, else ``default``), one row for each
    input row, repeated ones included.  A null URL has an empty host and path.
    Rules with a null field are ignored.  Other columns of ``pages`` are not read.
    """
    rules = rules.select("action", "host", "path").dropna()
    shapes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.length("path")).alias("lengths"),
    ).first()
    labels, lengths = sorted(shapes["labels"]), sorted(shapes["lengths"])

    # Repeated rows are counted first and restored at the end, so that one key's rows never pile up.
    rows = pages.select("page_id", "url").groupBy("page_id", "url").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))

    parts = F.split("host", r"\.")
    suffixes = F.filter(
        F.array(*[F.when(F.size(parts) >= n, F.substring_index("host", ".", -n)) for n in labels]).cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    prefixes = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    asked = (
        rows.withColumn("rule_host", F.explode_outer(suffixes))
        .withColumn("rule_path", F.explode_outer(prefixes))
        .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
        .withColumn("short", _short(F.col("digest")))
    )
    # One long orders the rules that fit a URL and names the winner: total length, host length, action.
    rank = (F.length("host") + F.length("path")).cast("long") * F.lit(1 << 32) + F.length("host") * 2
    listed = (
        rules.withColumn("rank", rank + (F.col("action") == "block").cast("int"))
        .withColumn("full", _digest(F.col("host"), F.col("path")))
        .groupBy("full")
        .agg(F.max("rank").alias("rank"))
        .withColumn("key", _short(F.col("full")))
    )
    won = (
        asked.join(listed, (F.col("short") == F.col("key")) & (F.col("digest") == F.col("full")), "left")
        .groupBy("page_id", "url", "copies", "host", "path")
        .agg(F.max("rank").alias("rank"))
    )
    total, of_host = F.shiftright("rank", 32), F.shiftright(F.col("rank").bitwiseAND(F.lit((1 << 32) - 1)), 1)
    return (
        won.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select(
            "page_id",
            "url",
            "host",
            "path",
            F.when(
                F.col("rank").isNotNull(),
                F.concat(
                    F.substring(F.col("host"), F.length("host") - of_host + 1, of_host),
                    F.substring(F.col("path"), F.lit(1), total - of_host),
                ),
            ).alias("rule"),
            F.when(F.col("rank").isNull(), F.lit(default))
            .when(F.col("rank").bitwiseAND(F.lit(1)) == 1, F.lit("block"))
            .otherwise(F.lit("allow"))
            .alias("verdict"),
        )
    )
