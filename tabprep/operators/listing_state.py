"""Current state of each listing from scrapes and revision events.

Every scrape and every revision becomes an *event row*.  A scrape carries all
its fields in one struct, ``base``.  A revision carries one struct for each field
that it sets.  Structs start with the event's time, so the greatest one is the
latest; at equal times change, price, mileage, condition and equipment decide,
with NULLs first.  The state of a listing is the maximum of each struct, so

* merging is a plain ``groupBy(id).agg(max(...))`` with map-side partial
  aggregation: a listing with very many events never gathers in one task;
* it is commutative and idempotent: events may arrive in any order, twice, or
  before the scrape they follow, and re-applying them changes nothing;
* long equipment texts are held once for each scrape.

A field comes from its latest revision if that is later than the latest scrape,
otherwise from the scrape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("price", "mileage", "condition", "equipment")

_FIELD_TYPES = "price:double,mileage:string,condition:string,equipment:string"
BASE_TYPE = f"struct<t:timestamp,{_FIELD_TYPES}>"
REVISION_TYPE = f"struct<t:timestamp,change:string,{_FIELD_TYPES}>"

REVISED = tuple(f"revised_{f}" for f in (*FIELDS, "status"))


def scrape_events(listings: DataFrame) -> DataFrame:
    """Each scrape sets every field and the status 'active' at its scrape time."""
    return listings.select(
        "id",
        F.struct(F.col("scraped_at").alias("t"), *FIELDS).cast(BASE_TYPE).alias("base"),
        *[F.lit(None).cast(REVISION_TYPE).alias(name) for name in REVISED],
        F.lit(None).cast("timestamp").alias("last_at"),
    )


def revision_events(revisions: DataFrame) -> DataFrame:
    """Revisions set the fields their change type sets."""
    c = F.col("change")
    has = {f: F.col(f).isNotNull() for f in FIELDS}
    good_price = has["price"] & ~F.isnan("price")
    sets = {
        "price": ((c == "price") & good_price) | ((c == "relist") & has["price"]),
        "mileage": ((c == "relist") | (c == "edit")) & has["mileage"],
        "condition": (c == "edit") & has["condition"],
        "equipment": (c == "edit") & has["equipment"],
        "status": c.isin("sold", "relist"),
    }
    revision = F.struct(F.col("revised_at").alias("t"), "change", *FIELDS).cast(REVISION_TYPE)
    return revisions.select(
        "id",
        F.lit(None).cast(BASE_TYPE).alias("base"),
        *[F.when(sets[f], revision).alias(f"revised_{f}") for f in (*FIELDS, "status")],
        F.col("revised_at").alias("last_at"),
    )


def merge_state(events: DataFrame) -> DataFrame:
    """Fold event rows (or earlier state rows) into one state row per id."""
    return events.groupBy("id").agg(*[F.max(c).alias(c) for c in ("base", *REVISED, "last_at")])


def current_view(state: DataFrame) -> DataFrame:
    """One row per scraped listing: status, price, mileage, condition, equipment, updated_at."""
    def latest(field: str, revised: Column, scraped: Column) -> Column:
        return F.when(F.col(f"revised_{field}.t") > F.col("base.t"), revised).otherwise(scraped).alias(field)

    status = F.when(F.col("revised_status.change") == "sold", "sold").otherwise("active")
    return state.filter(F.col("base.t").isNotNull()).select(
        "id",
        latest("status", status, F.lit("active")),
        *[latest(f, F.col(f"revised_{f}.{f}"), F.col(f"base.{f}")) for f in FIELDS],
        F.greatest("base.t", "last_at").alias("updated_at"),
    )
