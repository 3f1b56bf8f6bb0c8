"""Shared statistics: exact quantiles at scale, a global rank, histograms,
box statistics and lookup joins.

Exact quantiles are the one place where Spark's built-ins do not scale by
themselves: ``percentile`` keeps every distinct value of a group in one
task's memory. :func:`exact_quantiles` instead ranks values across many tasks
(value buckets from a sketch, prefix sums of bucket sizes, then a window
inside each bucket), so no task holds more than one bucket of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import cut_lineage, stored_copy


def _cols(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def join_stats(df: DataFrame, stats: DataFrame, by, how: str = "left") -> DataFrame:
    """Attach a per-group statistics table to ``df`` by the ``by`` keys.

    Keys match null to null. Spark picks the join by the sizes it sees.
    Without keys the single statistics row is attached as literal columns.
    """
    keys = _cols(by)
    if not keys:
        row = stats.first()
        return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in stats.schema.fields])
    renamed = stats.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    return df.join(renamed, same, how).drop(*[f"__k_{k}" for k in keys])


def value_counts(df: DataFrame, value: str, by=None) -> DataFrame:
    """(group keys, ``_v``, ``_w``): each distinct non-null value and its count.

    Counting non-null values (rather than filtering nulls first) keeps the
    value expression from being pushed below a repartition and evaluated
    twice; the null group gets weight 0 and is dropped after the aggregate.
    Without ``by`` a constant key ``_g`` stands in for the group.
    """
    user_keys = _cols(by)
    keys = user_keys or ["_g"]
    key_cols = [F.col(k) for k in user_keys] or [F.lit(0).alias("_g")]
    return (df.select(*key_cols, F.col(value).cast("double").alias("_v"))
            .groupBy(*keys, "_v").agg(F.count("_v").alias("_w"))
            .where(F.col("_w") > 0))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=None,
                    buckets: int | None = None) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group, at scale.

    Result: one row per group with columns ``n`` (non-null count) and
    ``q0, q1, ...`` in ``probs`` order (null when the group has no values).
    See :func:`weighted_quantiles` for how the work stays distributed.
    """
    return weighted_quantiles(value_counts(df, value, by), probs, by, buckets)


def weighted_quantiles(vc: DataFrame, probs: Sequence[float], by=None,
                       buckets: int | None = None) -> DataFrame:
    """Exact quantiles from a (group, ``_v``, ``_w``) value-count table.

    1. Values arrive reduced to (group, value, count): duplicates collapsed
       map-side, so a hot value costs one row. The table is stored, as the
       steps below read it more than once.
    2. A sketch over the distinct values picks bucket boundaries. Bucket
       sizes, summed per group, give the rank at which each bucket starts and
       so the few buckets that hold a wanted rank.
    3. Only those buckets are sorted, each by itself, to find the values at
       the wanted ranks.

    The result has one row per group. The group is carried as one struct, in
    which nulls equal each other, so a null group has its quantiles too.
    """
    keys = _cols(by)
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_g"))
    nb = buckets or max(int(vc.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    vc = stored_copy(vc.select(group.alias("_k"), "_v", "_w"), "value-counts")
    cuts = vc.agg(F.percentile_approx("_v", [i / nb for i in range(1, nb)], 10 * nb)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(vc)

    whole = Window.partitionBy("_k")
    starts = placed.groupBy("_k", "_b").agg(F.sum("_w").alias("_size")).select(
        "_k", "_b", "_size", F.sum("_size").over(whole).alias("_n"),
        (F.sum("_size").over(whole.orderBy("_b")) - F.col("_size")).alias("_start"))
    # The 0-based rank of each quantile may lie between two values.
    ranks = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    wanted = F.array_distinct(F.array(*[end(r).cast("long") for r in ranks for end in (F.floor, F.ceil)]))
    held = F.filter(wanted, lambda r: (r >= F.col("_start")) & (r < F.col("_start") + F.col("_size")))
    targets = starts.select("_k", "_b", "_n", "_start", held.alias("_ranks")).where(F.size("_ranks") > 0)

    inside = Window.partitionBy("_k", "_b").orderBy("_v")
    ranked = placed.join(targets, ["_k", "_b"]).withColumn(
        "_first", F.col("_start") + F.sum("_w").over(inside) - F.col("_w"))
    here = F.filter("_ranks", lambda r: (r >= F.col("_first")) & (r < F.col("_first") + F.col("_w")))
    found = ranked.select("_k", "_n", "_v", F.explode(here).alias("_r"))
    groups = (found.groupBy("_k") if keys else found.groupBy()).agg(
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("_n"),
        F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_at"))

    def at(rank):
        return F.try_element_at("_at", rank.cast("long"))

    return stored_copy(groups.select(
        *[F.col("_k")[k].alias(k) for k in keys], F.col("_n").alias("n"),
        *[(at(F.floor(r)) + (r - F.floor(r)) * (at(F.ceil(r)) - at(F.floor(r)))).alias(f"q{i}")
          for i, r in enumerate(ranks)]), "quantiles")


def mode_value(df: DataFrame, value: str):
    """Most frequent non-null value, the smallest on a tie; None if all null.

    Values are counted map-side first, then the top row is taken with a
    distributed top-1, so no task sees more than its share of values.
    """
    top = (df.groupBy(value).agg(F.count(value).alias("_n"))
           .orderBy(F.desc("_n"), F.asc_nulls_last(value)).limit(1).collect())
    return top[0][value] if top and top[0]["_n"] > 0 else None


def capped_histogram(values: DataFrame, value: str, bins: int, cap_p: float,
                     count_name: str = "count", mean: bool = False, median: bool = False) -> DataFrame:
    """Equal-width histogram of ``value`` after capping at its ``cap_p`` quantile.

    Values above the cap are moved to it. Bins span [min, cap], are
    left-closed and the last bin also holds the cap; when min equals the cap
    there is one bin. Every bin is returned, empty ones with count 0, with
    columns ``bin, lower, upper, <count_name>`` and, on request, the
    ``mean_uncapped`` and ``median_uncapped`` of the values, repeated on every row.
    """
    spark = values.sparkSession
    v = values.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    q = exact_quantiles(v, "_v", [0.0, 0.5, cap_p]).first()
    extras = {}
    if mean:
        extras["mean_uncapped"] = v.agg(F.avg("_v")).first()[0]
    if median:
        extras["median_uncapped"] = q["q1"]
    if not q["n"]:
        schema = f"bin int, lower double, upper double, {count_name} long" + "".join(
            f", {k} double" for k in extras)
        return spark.createDataFrame([], schema)
    lo, cap = float(q["q0"]), float(q["q2"])
    nbins = bins if cap > lo else 1
    width = (cap - lo) / nbins
    capped = F.least(F.col("_v"), F.lit(cap))
    idx = F.least(F.floor((capped - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(nbins)) if cap > lo else F.lit(1)
    counts = v.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = spark.range(1, nbins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == nbins, F.lit(cap))
                     .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
                    *[F.lit(x).cast("double").alias(k) for k, x in extras.items()])
            .orderBy("bin"))


def box_stats(df: DataFrame, value: str, by) -> DataFrame:
    """Box-plot statistics of ``value`` per group (non-null values only).

    n; q1, median, q3 by linear interpolation; whiskers at the furthest
    values within 1.5 IQR of the box; count of values outside the whiskers;
    notch at median -/+ 1.57 IQR / sqrt(n).
    """
    keys = _cols(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], keys).select(
        *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    joined = join_stats(rows, q, keys, "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("_iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("_iqr")
    # A value lies outside the whiskers exactly when it lies outside the fences.
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_high"),
        F.count(F.when((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence), 1)).alias("outliers"))
    out = join_stats(q, whiskers, keys, "left")
    notch = 1.57 * F.col("_iqr") / F.sqrt(F.col("n").cast("double"))
    return out.select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                      "whisker_low", "whisker_high",
                      F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"),
                      (F.col("median") - notch).alias("notch_low"),
                      (F.col("median") + notch).alias("notch_high"))


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add a 1-based row rank over the whole table in ``order`` (unique keys).

    Rows are range-partitioned and sorted by ``order`` and checkpointed, which
    pins each row's partition and position. The rank is then the row's
    position inside its partition plus the sizes of all earlier partitions.
    Only the per-partition counts (one row per partition) go through the
    driver; no task ever holds more than one range of rows.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = cut_lineage(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    with_id = ranged.withColumn("_mid", F.monotonically_increasing_id())
    pid = F.shiftrightunsigned(F.col("_mid"), 33)
    counts = with_id.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_c")).collect()
    offsets, running = [], 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(r["_pid"]), running))
        running += int(r["_c"])
    table = F.broadcast(spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (with_id.withColumn("_pid", pid).join(table, "_pid", "left")
            .withColumn(name, F.col("_off") + local + 1)
            .drop("_mid", "_pid", "_off"))
