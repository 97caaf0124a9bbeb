"""Histories of businesses and authors in order of time.

A running total seems to need all rows of a business in one task.  Here the rows
are sorted by business and date over the whole cluster and cut into runs of even
size, so a business with a third of all reviews spans a third of the runs.  Each
run adds up its own rows, and what earlier runs hold of the same business is
carried over.  Only the business in which a run begins can continue from an
earlier one, so at most one sum is carried into each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import valid_stars
from starlens.operators.joins import broadcast_if_bounded
from starlens.session import shared_dir

_MICROS_PER_DAY = 86_400_000_000


def in_runs(rows: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` with the column ``_run``: runs follow each other in order of ``key`` and ``by``.

    Rows that agree in both lie in one run.
    """
    shared_dir(rows.sparkSession)
    return rows.repartitionByRange(key, by).withColumn("_run", F.spark_partition_id()).checkpoint()


def totals_before(rows: DataFrame, key: str, by: str, values: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``before_<value>`` for each of ``values``: its sum over the rows of the same key with a lesser ``by``.

    ``rows`` has one row for each pair of ``key`` and ``by``, neither null.
    Without such rows the sum is 0.
    """
    runs = in_runs(rows, key, by)
    earlier = Window.partitionBy(key).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    carried = runs.groupBy(key, "_run").agg(*(F.sum(v).alias(v) for v in values))
    carried = carried.select(key, "_run", *(F.sum(v).over(earlier).alias(f"_carried_{v}") for v in values))
    carried = carried.dropna(subset=[f"_carried_{values[0]}"])
    inside = Window.partitionBy(key, "_run").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    own = runs.select("*", *(F.sum(v).over(inside).alias(f"_own_{v}") for v in values))
    joined = own.join(F.broadcast(carried), [key, "_run"], "left")
    zero = F.lit(0)
    before = (
        (F.coalesce(f"_own_{v}", zero) + F.coalesce(f"_carried_{v}", zero)).alias(f"before_{v}") for v in values
    )
    return joined.select(*rows.columns, *before)


def _narrow(current: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of current reviews, worked out once for all that reads them."""
    shared_dir(current.sparkSession)
    return current.select(*columns).checkpoint()


def _rated(current: DataFrame, key: str) -> DataFrame:
    """Per non-null key and date: ``n`` reviews, ``n_valid`` of them with valid stars, and ``stars``, the sum of these."""
    ok = valid_stars("stars")
    known = current.filter(F.col(key).isNotNull() & F.col("date").isNotNull())
    return known.groupBy(key, "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("n_valid"),
        F.coalesce(F.sum(F.when(ok, F.col("stars"))), F.lit(0.0)).alias("stars"),
    )


def prior_history(current: DataFrame) -> DataFrame:
    """For each current review, the ratings that its business and its author had before it was written.

    Returns ``review_id, business_n, business_mean, user_n, user_mean``: the
    number and mean of the valid stars of current reviews with the same business
    (author) and an earlier date.  Reviews of the same moment don't see each
    other, so no rating enters its own row.  Without earlier ratings, or for a
    null id, the number is 0 and the mean null.
    """
    rated = _narrow(current, "review_id", "business_id", "user_id", "date", "stars")
    found = rated.drop("stars")
    for key, name in (("business_id", "business"), ("user_id", "user")):
        before = totals_before(_rated(rated, key), key, "date", ("n_valid", "stars")).select(
            key,
            "date",
            F.col("before_n_valid").alias(f"{name}_n"),
            (F.col("before_stars") / F.nullif("before_n_valid", F.lit(0))).alias(f"{name}_mean"),
        )
        found = found.join(before, [key, "date"], "left")
    number = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("business_n", "user_n")}
    return found.withColumns(number).select("review_id", "business_n", "business_mean", "user_n", "user_mean")


def review_bursts(current: DataFrame, days: int = 7) -> DataFrame:
    """The busiest ``days`` of each business, and how the ratings in them differ from its others.

    Windows start at the date of a review and last ``days`` times 24 hours, end
    excluded.  Returns ``business_id, n_reviews, window_start, n_window,
    avg_window, avg_other``; of equally full windows the earliest counts.  What a
    window holds is the total before its end less the total before its start, so
    each date is looked up twice and no window is gathered anywhere.
    """
    counts = ("n", "n_valid", "stars")
    start = _narrow(_rated(current, "business_id").withColumn("time", F.unix_micros("date")), "business_id", "time", *counts)
    span = F.lit(days * _MICROS_PER_DAY)
    marks = start.withColumn("starts", F.lit(True)).unionByName(
        start.select("business_id", (F.col("time") + span).alias("time"), *(F.lit(0).alias(c) for c in counts)), True
    )
    marks = marks.groupBy("business_id", "time").agg(
        *(F.sum(c).alias(c) for c in counts),
        F.coalesce(F.bool_or("starts"), F.lit(False)).alias("starts"),
        F.bool_or(F.col("starts").isNull()).alias("ends"),
    )
    totals = totals_before(marks, "business_id", "time", counts)

    def side(is_one: str, shift: Column, sign: int) -> DataFrame:
        return totals.filter(is_one).select(
            "business_id", (F.col("time") - shift).alias("start"), *((F.col(f"before_{c}") * sign).alias(c) for c in counts)
        )

    windows = side("starts", F.lit(0), -1).unionByName(side("ends", span, 1))
    windows = windows.groupBy("business_id", "start").agg(*(F.sum(c).alias(c) for c in counts))
    fullest = F.max(F.struct("n", (-F.col("start")).alias("start"), "n_valid", "stars")).alias("w")
    whole = start.groupBy("business_id").agg(*(F.sum(c).alias(f"all_{c}") for c in counts))
    others = F.nullif(F.col("all_n_valid") - F.col("w.n_valid"), F.lit(0))
    return (
        windows.groupBy("business_id")
        .agg(fullest)
        .join(whole, "business_id")
        .select(
            "business_id",
            F.col("all_n").alias("n_reviews"),
            F.timestamp_micros(-F.col("w.start")).alias("window_start"),
            F.col("w.n").cast("long").alias("n_window"),
            (F.col("w.stars") / F.nullif(F.col("w.n_valid"), F.lit(0))).alias("avg_window"),
            ((F.col("all_stars") - F.col("w.stars")) / others).alias("avg_other"),
        )
    )


def _gaps(current: DataFrame) -> DataFrame:
    """``business_id, gap, n``: how often each time in microseconds lies between consecutive reviews of a business."""
    runs = in_runs(_rated(current, "business_id").select("business_id", F.unix_micros("date").alias("time"), "n"), "business_id", "time")
    earlier = Window.partitionBy("business_id").orderBy("_run")
    last = runs.groupBy("business_id", "_run").agg(F.max("time").alias("time"))
    last = last.select("business_id", "_run", F.lag("time").over(earlier).alias("_carried")).dropna(subset=["_carried"])
    inside = Window.partitionBy("business_id", "_run").orderBy("time")
    steps = runs.withColumn("_before", F.lag("time").over(inside)).join(F.broadcast(last), ["business_id", "_run"], "left")
    gap = F.col("time") - F.coalesce("_before", "_carried")
    # Reviews of the same moment follow each other without a gap.
    zero, one = (F.lit(n).cast("long") for n in (0, 1))
    each = F.array(F.struct(gap.alias("gap"), one.alias("n")), F.struct(zero.alias("gap"), (F.col("n") - 1).alias("n")))
    steps = steps.select("business_id", F.inline(each)).filter("gap is not null and n > 0")
    return steps.groupBy("business_id", "gap").agg(F.sum("n").alias("n"))


def review_gaps(current: DataFrame) -> DataFrame:
    """How regularly each business is reviewed, and for how long it has been quiet.

    Returns ``business_id, n_reviews, median_gap_days, longest_gap_days,
    last_date, quiet_days``.  Gaps are the times between consecutive reviews in
    days of 24 hours; quiet days run from a business's last review to the last
    review of all.  The median is exact, the lower one of two middle gaps: equal
    gaps are counted, and the totals before each gap tell which holds the middle.
    """
    current = _narrow(current, "business_id", "date", "stars")
    last = current.agg(F.max(F.unix_micros("date"))).first()[0]
    days = lambda micros: micros / F.lit(float(_MICROS_PER_DAY))
    ranked = totals_before(_gaps(current), "business_id", "gap", ("n",))
    whole = current.filter("business_id is not null").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.max("date").alias("last_date")
    )
    # The middle of the n_reviews - 1 gaps, counted from 1, is n_reviews / 2 rounded down.
    middle = F.floor(F.col("n_reviews") / 2)
    holds = (F.col("before_n") < middle) & (middle <= F.col("before_n") + F.col("n"))
    gaps = ranked.join(whole.select("business_id", "n_reviews"), "business_id").groupBy("business_id").agg(
        days(F.max(F.when(holds, F.col("gap")))).alias("median_gap_days"), days(F.max("gap")).alias("longest_gap_days")
    )
    quiet = days(F.lit(last) - F.unix_micros("last_date")).alias("quiet_days")
    return whole.join(gaps, "business_id", "left").select(
        "business_id", "n_reviews", "median_gap_days", "longest_gap_days", "last_date", quiet
    )


def rating_shifts(current: DataFrame) -> DataFrame:
    """When the ratings of each business changed most for good, and by how much.

    Every date of a valid rating but the first splits a business's ratings into
    those before it and all others.  The split that explains most of their
    variance is returned: ``business_id, shift_date, n_before, n_after,
    avg_before, avg_after, score``, the score being that part of the sum of
    squares.  Of equally good splits (within a relative 1e-9) the earliest counts.
    """
    rated = _narrow(_rated(current.filter(valid_stars("stars")), "business_id"), "business_id", "date", "n", "stars")
    whole = rated.groupBy("business_id").agg(F.sum("n").alias("_n"), F.sum("stars").alias("_stars"))
    splits = totals_before(rated, "business_id", "date", ("n", "stars")).filter("before_n > 0")
    splits = splits.join(broadcast_if_bounded(whole), "business_id")
    splits = splits.select(
        "business_id",
        F.col("date").alias("shift_date"),
        F.col("before_n").alias("n_before"),
        (F.col("_n") - F.col("before_n")).alias("n_after"),
        (F.col("before_stars") / F.col("before_n")).alias("avg_before"),
        ((F.col("_stars") - F.col("before_stars")) / (F.col("_n") - F.col("before_n"))).alias("avg_after"),
    )
    weight = F.col("n_before").cast("double") * F.col("n_after") / (F.col("n_before") + F.col("n_after"))
    splits = splits.withColumn("score", weight * F.pow(F.col("avg_after") - F.col("avg_before"), F.lit(2.0))).checkpoint()
    best = splits.groupBy("business_id").agg((F.max("score") * (1 - 1e-9)).alias("_least"))
    first = F.min(F.struct(*splits.columns[1:])).alias("_s")
    found = splits.join(broadcast_if_bounded(best), "business_id").filter("score >= _least")
    return found.groupBy("business_id").agg(first).select("business_id", "_s.*")
