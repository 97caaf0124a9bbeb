"""Connected components of large graphs, and communities of authors and businesses linked by reviews.

:func:`connected_components` turns a graph into stars.  Each round first links
every node's greater neighbours to the least node around it, then every node's
smaller neighbours to the least of those.  Distances shrink geometrically, so
the number of rounds grows with the logarithm of the longest chain.  A round is
two grouped minimums (partially aggregated, so a node with very many links is
reduced before any shuffle) and two joins.  Its links are checkpointed to the
shared folder, which keeps the plan short and bounds what a lost executor makes
Spark recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import shared_dir


def _signature(links: DataFrame):
    """Equal for equal sets of links."""
    mixed = F.xxhash64("hi", "lo")
    return links.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 32))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link to another; the component is its least node.

    ``links`` has two columns of one orderable type.  Links with a null, of a
    node to itself and repeated ones change nothing.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    links = links.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    before, now = None, _signature(links)
    while now != before:
        around = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = around.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = small.union(least).distinct().checkpoint()
        before, now = now, _signature(links)
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def review_links(reviews: DataFrame) -> DataFrame:
    """Distinct ``user_id, business_id`` links with the number of review rows behind each."""
    return (
        reviews.filter(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .groupBy("user_id", "business_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def reviewer_components(reviews: DataFrame) -> DataFrame:
    """One row per component: ``component`` (least business id), ``n_businesses``,
    ``n_users`` and ``n_reviews`` (review rows linking inside it)."""
    shared_dir(reviews.sparkSession)
    links = review_links(reviews).checkpoint()
    # Authors and businesses never share a node; businesses sort first, so they name the components.
    business, user = F.concat(F.lit("b"), "business_id"), F.concat(F.lit("u"), "user_id")
    nodes = connected_components(links.select(business, user))
    is_business = F.col("node").startswith("b")
    members = nodes.groupBy("component").agg(
        F.count_if(is_business).alias("n_businesses"), F.count_if(~is_business).alias("n_users")
    )
    per_business = links.groupBy(business.alias("node")).agg(F.sum("n_rows").alias("n_rows"))
    reviewed = per_business.join(nodes, "node").groupBy("component").agg(F.sum("n_rows").alias("n_reviews"))
    return members.join(reviewed, "component").withColumn("component", F.substring("component", 2, 1 << 30))
