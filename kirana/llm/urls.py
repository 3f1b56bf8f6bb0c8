"""URL filters: a sort-merge join of URLs with host and path rules.

A host's labels in reverse order, each closed by a full stop, form its
canonical key: ``a.example.net`` becomes ``net.example.a.``. All subdomains of
a host then lie in one interval of the sorted keys, and these intervals are
nested or apart. URLs are range-partitioned by key; each part also gets the
rules whose interval reaches into it. A sweep in key order keeps the stack of
intervals it is inside of, so it holds only nested rules in memory, whatever
the number of URLs and rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.session import stored_copy

#: Largest character after the full stop that closes a label: ends a key's interval.
_AFTER = "/"

JUDGED = pa.schema([("page_id", pa.int64()), *((name, pa.string()) for name in ("host", "path", "rule", "verdict"))])


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each closed by a full stop."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted rows (part, key, is_url, host, path, url_id, verdict) with the open rules.

    ``stack`` holds the hosts whose interval the sweep is inside of, outermost
    first, each with its verdicts by path.
    """
    part, stack = None, []
    for batch in batches:
        judged = []
        for row in batch.to_pylist():
            if row["part"] != part:
                part, stack = row["part"], []
            while stack and not row["key"].startswith(stack[-1][0]):
                stack.pop()
            if not row["is_url"]:
                if not stack or stack[-1][0] != row["key"]:
                    stack.append((row["key"], row["host"], {}))
                stack[-1][2].setdefault(row["path"], row["verdict"])
                continue
            best = max(((len(host) + len(path), len(host), host + path, verdict) for _, host, paths in stack
                        for path, verdict in paths.items() if row["path"].startswith(path)), default=None)
            judged.append({"page_id": row["url_id"], "host": row["host"], "path": row["path"],
                           "rule": best and best[2], "verdict": best and best[3]})
        yield pa.RecordBatch.from_pylist(judged, schema=JUDGED)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every URL of ``pages`` (page_id, url) by the longest rule that fits.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Returns page_id, host,
    path, rule (null if none fits) and verdict (``default`` if none fits), one
    row for each row of ``pages``. A null URL or one without ``://`` has an
    empty host and path. Of rules with the same host and path, the first
    verdict in alphabetical order holds; rules with a null are left out.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select(F.col("page_id").alias("url_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    # page_id splits a host that many URLs share over several parts
    urls = stored_copy(urls.repartitionByRange(parts, "key", "url_id").withColumn("part", F.spark_partition_id()),
                       "urls")

    # at most one row for each shuffle partition
    ends = urls.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect()
    bounds = F.array(*(F.struct(F.lit(x["part"]).alias("part"), F.lit(x["first"]).alias("first"),
                                F.lit(x["last"]).alias("last")) for x in ends))
    keyed = (rules.select("host", "path", "verdict").dropna().withColumn("key", host_key(F.col("host"))))
    if ends:
        until = F.concat(F.expr("left(key, length(key) - 1)"), F.lit(_AFTER))
        reached = F.filter(bounds, lambda b: (b["last"] >= F.col("key")) & (b["first"] < until))
        keyed = keyed.withColumn("part", F.explode(F.transform(reached, lambda b: b["part"])))
    else:
        keyed = keyed.withColumn("part", F.lit(0))
    both = (urls.select("part", "key", F.lit(True).alias("is_url"), "host", "path", "url_id",
                        F.lit(None).cast("string").alias("verdict"))
            .unionByName(keyed.select("part", "key", F.lit(False).alias("is_url"), "host", "path",
                                      F.lit(None).cast("long").alias("url_id"), "verdict")))
    judged = (both.repartition(parts, "part").sortWithinPartitions("part", "key", "is_url", "path", "verdict")
              .mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string"))
    return judged.fillna({"verdict": default})
