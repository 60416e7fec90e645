"""Products that are clicked in the same sessions, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

RELATED_PRODUCTS = 10
#: Products of one session that are paired in one row of work; longer sessions are dealt over the cluster.
PAIRED_AT_ONCE = 500


def _pairs(sets: DataFrame, at_once: int) -> DataFrame:
    """Every two products ``a < b`` of each session's sorted ``products``."""
    size = F.size("products")
    parts = sets.where(size > 1).select("products", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / at_once).cast("int"))).alias("part"))
    # only long sessions are shuffled, as their pairs would keep one task busy
    long = parts.where(size > at_once).repartition("part", F.xxhash64("products"))
    dealt = parts.where(size <= at_once).unionByName(long)
    first = F.sequence(F.col("part") * at_once + 1, F.least(size, (F.col("part") + 1) * at_once))
    placed = dealt.select("products", F.explode(first).alias("place"))
    return placed.select(F.element_at("products", F.col("place")).alias("a"),
                         F.explode(F.slice("products", F.col("place") + 1, size)).alias("b"))


def also_clicked(actions: DataFrame, products: DataFrame, n: int = RELATED_PRODUCTS,
                 at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """For each product the ``n`` others most often clicked in the same sessions, relative to all sessions with either.

    Products are those of the product table; rows without a user count too, and repeated
    clicks of a session count once.  ``similarity`` is the share of sessions with both
    products among those with at least one; ties go to more common sessions, then to the
    lesser product id.  Pairs are counted before the shuffle, and rankings are
    trimmed to ``n`` in each task, so a popular product never gathers all its pairs in one.
    """
    clicks = actions.where("click_product_id is not null").select("session_id", F.col("click_product_id").alias("product_id"))
    known = clicks.join(products.select("product_id"), "product_id", "left_semi")
    # read twice: for the pairs and for the sessions of each product
    sets = known.groupBy("session_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")).select("products").checkpoint()
    sessions = sets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("sessions"))
    together = _pairs(sets, at_once).groupBy("a", "b").agg(F.count("*").alias("sessions_together"))
    counted = (together.join(sessions.toDF("a", "sessions_a"), "a").join(sessions.toDF("b", "sessions_b"), "b")
               .withColumn("similarity", F.col("sessions_together") / (F.col("sessions_a") + F.col("sessions_b") - F.col("sessions_together"))))
    ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("way")
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("sessions_together"), "other_product_id")
    return (counted.select(ways, "sessions_together", "similarity").select("way.*", "sessions_together", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("product_id", "rank", "other_product_id", "sessions_together", "similarity"))
