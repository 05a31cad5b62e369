"""What is bought together: pairs of items, and items to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlforge.operators.relational import SMALL_ROWS, broadcast_if_small, number_rows
from etlforge.session import ensure_checkpoint_dir

# Items of one basket that a task pairs with the whole basket at a time.
ITEMS_PER_PART = 500
# Most telling other items kept for each item; all others count by their popularity alone.
NEIGHBOURS = 50
# Owners of an item that tell as much about it as what all others do.
PRIOR_OWNERS = 200


def item_pairs(owned: DataFrame, owner: str, item: str, items_per_part: int = ITEMS_PER_PART) -> DataFrame:
    """For each two items with a common owner, ``item_a`` before ``item_b`` as text,
    the number of ``both`` owners.

    ``owned`` has each (owner, item) once. A large basket is cut into parts, each
    paired with all its items on its own, so that no task has to pair a basket
    that holds much of the table.
    """
    parts = owned.groupBy(owner).agg(F.ceil(F.count(F.lit(1)) / items_per_part).cast("int").alias("_parts"))
    sized = owned.join(parts, owner)
    left = sized.select(owner, F.col(item).alias("item_a"), F.pmod(F.xxhash64(item), F.col("_parts")).cast("int").alias("_part"))
    right = sized.select(owner, F.col(item).alias("item_b"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    paired = left.join(right, [owner, "_part"]).where(F.col("item_a") < F.col("item_b"))
    return paired.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("both"))


def recommend(owned: DataFrame, owner: str, item: str, k: int, neighbours: int = NEIGHBOURS,
              prior: float = PRIOR_OWNERS) -> DataFrame:
    """The ``k`` best items that each owner lacks: owner, ``rank``, item and ``score``.

    An item's score is the share of all owners who have it, plus the mean, over the
    owner's items, of how much more often their owners have it than expected. Few
    common owners tell little, so this gain is shrunk by ``prior``. Of each item's
    gains the ``neighbours`` largest count.

    ``owned`` has each (owner, item) once. Owners get fewer rows only where they
    lack fewer items. Each meets the items of its neighbours and as many popular
    ones as it has items and ``k`` more, enough to find ``k`` that it lacks. Unless there
    are very many items, owners are dealt out once and all this happens where they are.
    """
    ensure_checkpoint_dir(owned.sparkSession)
    owned = owned.select(owner, item).checkpoint()
    owners = owned.agg(F.count_distinct(owner)).scalar()
    popular = owned.groupBy(item).agg(F.count(F.lit(1)).alias("_owners")).withColumn("_share", F.col("_owners") / owners)
    popular = number_rows(popular, [F.desc("_owners"), F.col(item)], "_place", "bigint")

    pairs = item_pairs(owned, owner, item)
    both_ways = pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "both"))
    known = popular.select(F.col(item).alias("item_a"), "_owners")
    shares = popular.select(F.col(item).alias("item_b"), "_share", "_place")
    gain = (F.col("both") - F.col("_owners") * F.col("_share")) / (F.col("_owners") + prior)
    best = Window.partitionBy("item_a").orderBy(F.desc("_gain"), "item_b")
    gains = (both_ways.join(known, "item_a").join(shares, "item_b").select("item_a", "item_b", "_place", gain.alias("_gain"))
                      .where("_gain > 0").withColumn("_nth", F.row_number().over(best)).where(F.col("_nth") <= neighbours))

    # Items go by their place in popularity from here on.
    def met(place, gain=F.lit(0.0), has=F.lit(False)):
        return F.struct(place.alias("_place"), gain.alias("_gain"), has.alias("_has"))

    near = gains.groupBy(F.col("item_a").alias(item)).agg(F.collect_list(met(F.col("_place"), F.col("_gain"))).alias("_near"))
    items = popular.select(item, "_place").join(near, item, "left").checkpoint()
    size = F.count(F.lit(1)).over(Window.partitionBy(owner))
    nth = F.row_number().over(Window.partitionBy(owner).orderBy(item)).cast("bigint")
    baskets = owned.select(owner, item, nth.alias("_nth"), size.alias("_size")).join(broadcast_if_small(items, SMALL_ROWS // neighbours), item)
    common = F.sequence("_nth", F.when(F.col("_nth") == F.col("_size"), F.col("_size") + k).otherwise(F.col("_nth")))
    seen = F.concat(F.array(met(F.col("_place"), has=F.lit(True))), F.transform(common, lambda place: met(place)), F.coalesce("_near", F.array()))
    lacking = baskets.select(owner, "_size", F.inline(seen)).groupBy(owner, "_size", "_place").agg(
        F.sum("_gain").alias("_gain"), F.max("_has").alias("_has")).where("NOT _has")
    scored = lacking.join(broadcast_if_small(popular), "_place").select(
        owner, item, (F.col("_share") + F.col("_gain") / F.col("_size")).alias("score"))
    order = Window.partitionBy(owner).orderBy(F.desc("score"), item)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(owner, "rank", item, "score")
