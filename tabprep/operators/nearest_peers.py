"""The most similar priced listings among those of the same make, without comparing all pairs.

Similar means the smallest difference in year, then in kilometres, then the
smallest id.  The search looks only where an answer can be:

* of the priced listings with the same make, year and kilometres, the first few ids;
* of the years, the nearest ones that together hold enough priced listings;
* within a year, the neighbours of a listing in the order of kilometres.  All rows
  of a make and year are sorted across tasks (see ``OrderedRows``), and priced
  ones are packed into short blocks by their position, so a listing meets at most
  two blocks a year, however common its make is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators.ordered_rows import PART, OrderedRows
from tabprep.session import Scratch


def _years_to_search(rows: DataFrame, count: int) -> DataFrame:
    """Per make and year, the years whose priced listings can be among the nearest ``count``."""
    years = rows.groupBy("make", "year").agg(F.count("price").alias("n"))
    # Position of each year among those of its make that have priced listings.
    place = F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).over(Window.partitionBy("make").orderBy("year"))
    years = years.withColumn("place", place)
    priced = years.filter("n > 0").select("make", "place", F.col("year").alias("near_year"), "n")
    around = years.select("make", "year", F.explode(F.sequence(F.col("place") - count, F.col("place") + count)).alias("place"))
    gap = F.abs(F.col("near_year") - F.col("year"))
    nearer = Window.partitionBy("make", "year").orderBy("year_gap").rangeBetween(Window.unboundedPreceding, -1)
    found = around.join(priced, ["make", "place"]).withColumn("year_gap", gap)
    # The listing itself may be one of the priced ones counted, so one more is needed.
    return found.withColumn("nearer", F.coalesce(F.sum("n").over(nearer), F.lit(0))).filter(
        F.col("nearer") <= count).select("make", "year", "near_year", "year_gap")


def nearest_peers(listings: DataFrame, scratch: Scratch, count: int = 5, parts: int | None = None) -> DataFrame:
    """For each listing its ``count`` nearest priced peers, or all if there are fewer.

    ``listings`` has one row per ``id`` with ``make`` (any type that can be
    sorted), ``year``, ``km`` and ``price``; rows with a NULL price are searched
    for but never found.  Returns ``id``, ``rank`` from 1, ``peer_id``,
    ``year_gap``, ``km_gap`` and ``peer_price``.
    """
    rows = scratch.keep(listings.select("id", "make", "year", "km", "price"))
    first_ids = F.row_number().over(Window.partitionBy("make", "year", "km").orderBy("id"))
    priced = rows.filter("price IS NOT NULL").withColumn("n", first_ids).filter(F.col("n") <= count + 1)

    def placed(make_year: Column, asks: bool, *columns) -> list[Column]:
        return [make_year.alias("cell"), F.struct("km", F.lit(asks).alias("asks"), "id").alias("place"), *columns]

    asking = rows.select("id", "make", "year", "km").join(_years_to_search(rows, count), ["make", "year"])
    both = priced.select(*placed(F.struct("make", "year"), False, "price", F.lit(None).cast("int").alias("year_gap"))).unionByName(
        asking.select(*placed(F.struct("make", F.col("near_year").alias("year")), True, F.lit(None).cast("double").alias("price"),
                              "year_gap")))
    ordered = OrderedRows(both, "cell", "place", scratch, parts)
    is_priced = (~F.col("place.asks")).cast("long")
    before = ordered.carried(ordered.rows, {"earlier": F.sum(is_priced)}, F.sum)
    up_to = F.sum(is_priced).over(ordered.window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # How many priced listings of the cell have at most these kilometres.
    position = up_to + F.coalesce("earlier", F.lit(0))
    counted = scratch.keep(ordered.rows.join(before, [PART, "cell"], "left").select(
        "cell", "place.*", "price", "year_gap", position.alias("position")))

    # Going down, ties in kilometres end with their smallest id, so a whole tie may have to be crossed.
    below, above = 2 * count + 1, count
    block = below + above
    blocks = counted.filter("NOT asks").groupBy("cell", F.floor((F.col("position") - 1) / block).alias("block")).agg(
        F.collect_list(F.struct("km", "id", "price")).alias("peers"))
    met = F.sequence(F.floor((F.col("position") - below) / block), F.floor((F.col("position") + above - 1) / block))
    pairs = counted.filter("asks").select("cell", "id", "km", "year_gap", F.explode(met).alias("block")).join(
        blocks, ["cell", "block"])
    near = F.transform(F.filter("peers", lambda p: p["id"] != F.col("id")), lambda p: F.struct(
        F.col("year_gap"), F.abs(p["km"] - F.col("km")).alias("km_gap"), p["id"].alias("peer_id"), p["price"].alias("peer_price")))
    best = pairs.select("id", F.slice(F.array_sort(near), 1, count).alias("near"))
    # A few short lists for each listing.
    best = best.groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, count).alias("near"))
    return best.select("id", F.posexplode("near").alias("at", "peer")).select(
        "id", (F.col("at") + 1).alias("rank"), "peer.peer_id", "peer.year_gap", "peer.km_gap", "peer.peer_price")
