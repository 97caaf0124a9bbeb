"""Recommends businesses to authors by what similar authors think of them.

Ratings are explained by how good a business is and by how its traits suit an
author's taste, both learned from all ratings.  No author is paired with every
business: authors are put into groups of like taste, each group keeps a list of the
businesses that suit it best, and an author picks from the list of their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import valid_stars
from starlens.operators.timeline import in_runs

_NO_FACTORS = "array_repeat(0f, {rank})"


def numbered(ids: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct non-null values of a column with consecutive numbers from 0, as the factor model needs."""
    runs = in_runs(ids.select(column).dropna().distinct(), column, column)
    counts = runs.groupBy("_run").agg(F.count(F.lit(1)).alias("_n"))
    # One row per run, so this window is small whatever the number of ids.
    before = F.sum("_n").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_run", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_run").orderBy(column)) - 1
    placed = runs.withColumn("_place", place).join(F.broadcast(starts), "_run")
    return placed.select(column, (F.col("_start") + F.col("_place")).cast("int").alias(number))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)


def fit_tastes(current: DataFrame, rank: int = 8, reg: float = 0.7, smoothing: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """Learns what authors like from current reviews with valid stars.

    Returns ``(authors, businesses)``: ``user_id, taste`` for every author and
    ``business_id, level, traits`` for every rated business.  An author's expected
    stars for a business are its level plus the product of taste and traits.  The
    level is its mean rating, drawn toward the mean of all with weight
    ``smoothing``; authors without a valid rating have a taste of zeros.
    """
    from pyspark.ml.recommendation import ALS

    authors = numbered(current, "user_id", "user").checkpoint()
    rated = current.filter(valid_stars("stars")).dropna(subset=["user_id", "business_id"])
    businesses = numbered(rated, "business_id", "business")
    mean = rated.agg(F.avg("stars")).first()[0] or 0.0
    level = (F.sum("stars") + smoothing * mean) / (F.count(F.lit(1)) + smoothing)
    businesses = businesses.join(rated.groupBy("business_id").agg(level.alias("level")), "business_id").checkpoint()
    examples = rated.join(authors, "user_id").join(businesses, "business_id")
    examples = examples.groupBy("user", "business").agg(F.avg(F.col("stars") - F.col("level")).cast("float").alias("rating"))
    none = F.expr(_NO_FACTORS.format(rank=rank))
    if examples.isEmpty():
        return authors.select("user_id", none.alias("taste")), businesses.select("business_id", "level", none.alias("traits"))
    model = ALS(
        rank=rank, regParam=reg, maxIter=10, seed=11, userCol="user", itemCol="business", ratingCol="rating"
    ).fit(examples.checkpoint())
    taste = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste"))
    traits = model.itemFactors.select(F.col("id").alias("business"), F.col("features").alias("traits"))
    return (
        authors.join(taste, "user", "left").select("user_id", F.coalesce("taste", none).alias("taste")).checkpoint(),
        businesses.join(traits, "business").select("business_id", "level", "traits").checkpoint(),
    )


def _grouped(authors: DataFrame, groups: int) -> tuple[DataFrame, list[list[float]]]:
    """Authors with the number of their group of like taste, and the middle of each group."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    points = authors.withColumn("_point", array_to_vector("taste")).checkpoint()
    model = KMeans(k=groups, seed=11, featuresCol="_point", predictionCol="group").fit(points)
    return model.transform(points).drop("_point"), [[float(x) for x in c] for c in model.clusterCenters()]


def recommend(current: DataFrame, n: int = 10, groups: int = 32, listed: int = 200) -> DataFrame:
    """The ``n`` businesses that each author would probably rate highest among those they have not reviewed.

    Returns ``user_id, rank, business_id, expected_stars`` for every non-null
    author, best first, ties by id.  Candidates are the ``listed`` businesses
    that suit an author's group best; who has reviewed nearly all of these gets
    fewer than ``n``.  Only reviews of listed businesses are looked up per
    author, so even the busiest author's row stays small.
    """
    authors, businesses = fit_tastes(current)
    if authors.isEmpty():
        return current.sparkSession.createDataFrame([], "user_id string, rank int, business_id string, expected_stars double")
    authors, middles = _grouped(authors, groups)
    middle = F.array(*(F.struct(F.lit(i).alias("group"), F.array(*map(F.lit, m)).alias("middle")) for i, m in enumerate(middles)))
    suited = businesses.select("*", F.inline(middle)).withColumn("_fit", F.col("level") + _dot(F.col("middle"), F.col("traits")))
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("_fit"), "business_id"))
    suited = suited.withColumn("_place", place).filter(F.col("_place") <= listed).drop("_place", "_fit", "middle").checkpoint()
    lists = suited.groupBy("group").agg(F.collect_list(F.struct("business_id", "level", "traits")).alias("listed"))
    known = current.join(F.broadcast(suited.select("business_id").distinct()), "business_id", "left_semi")
    known = known.groupBy("user_id").agg(F.collect_set("business_id").alias("known"))
    new = F.filter("listed", lambda b: ~F.array_contains(F.coalesce("known", F.array().cast("array<string>")), b.business_id))
    scored = F.transform(
        new, lambda b: F.struct((-(b.level + _dot(F.col("taste"), b.traits))).alias("s"), b.business_id.alias("business_id"))
    )
    found = authors.join(known, "user_id", "left").join(F.broadcast(lists), "group")
    found = found.select("user_id", F.posexplode(F.slice(F.array_sort(scored), 1, n)).alias("rank", "b"))
    stars = F.least(F.greatest(-F.col("b.s"), F.lit(1.0)), F.lit(5.0))
    return found.select("user_id", (F.col("rank") + 1).alias("rank"), "b.business_id", stars.alias("expected_stars"))
