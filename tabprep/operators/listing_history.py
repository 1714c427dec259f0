"""Every past state of each listing, with the time span in which it held.

Scrapes and revisions of one time are first folded into one event, which says for
each field what it sets, if anything.  A listing's state at an event is the last
value set for each field up to then.  Both steps work for a listing with any
number of events (see ``OrderedRows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import qcol
from tabprep.operators import listing_state
from tabprep.operators.listing_state import FIELDS
from tabprep.operators.ordered_rows import PART, OrderedRows
from tabprep.session import Scratch

STATE = ("status", *FIELDS)


def tied_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """The (key, order) pairs that rows with different content share.

    Rows are compared by 128 bits of hashes over all columns, so that copies
    combine before the shuffle and long texts stay out of it.
    """
    cells = [c for name in df.columns for c in (qcol(name).isNull(), qcol(name))]
    hashes = {"a": F.xxhash64(*cells), "b": F.xxhash64(F.lit("second hash"), *cells)}
    ends = df.groupBy(key, order).agg(*[f(h).alias(f"{f.__name__}_{n}") for n, h in hashes.items() for f in (F.min, F.max)])
    return ends.filter("min_a != max_a OR min_b != max_b").select(key, order)


def _events(listings: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per listing and time: for each field, a struct with the value set then, or NULL."""
    both = listing_state.scrape_events(listings).unionByName(listing_state.revision_events(revisions))
    at = F.coalesce("base.t", "last_at").alias("at")
    folded = both.groupBy("id", at).agg(*[F.max(c).alias(c) for c in ("base", *listing_state.REVISED)])
    scraped = F.col("base").isNotNull()

    def setting(field: str, from_scrape: Column, from_revision: Column) -> Column:
        revised = F.when(F.col(f"revised_{field}").isNotNull(), F.struct(from_revision.alias("value")))
        return F.when(scraped, F.struct(from_scrape.alias("value"))).otherwise(revised).alias(field)

    sold = F.when(F.col("revised_status.change") == "sold", "sold").otherwise("active")
    return folded.select(
        "id", "at", F.when(scraped, True).alias("listed"), setting("status", F.lit("active"), sold),
        *[setting(f, F.col(f"base.{f}"), F.col(f"revised_{f}.{f}")) for f in FIELDS])


def listing_history(listings: DataFrame, revisions: DataFrame, scratch: Scratch, parts: int | None = None) -> DataFrame:
    """``id``, ``valid_from``, ``valid_to`` and the state in that span, one row per change of state.

    Revisions before the first scrape of a listing have no effect, and a listing
    whose rows differ at one scrape time has no defined history and is left out.
    ``valid_to`` is NULL for the state that still holds.
    """
    ordered = OrderedRows(_events(listings, revisions), "id", "at", scratch, parts)
    set_fields = ("listed", *STATE)
    before = ordered.carried(
        ordered.rows, {f"earlier_{f}": F.max_by(f, F.when(F.col(f).isNotNull(), F.col("at"))) for f in set_fields},
        lambda name: F.last(name, ignorenulls=True))
    within = ordered.window()
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def state(value) -> Column:
        return F.when(value("listed"), F.struct(*[value(f)["value"].alias(f) for f in STATE]))

    states = ordered.rows.join(before, [PART, "id"], "left").select(
        PART, "id", "at", state(lambda f: F.col(f"earlier_{f}")).alias("earlier"),
        state(lambda f: F.coalesce(F.last(f, ignorenulls=True).over(so_far), f"earlier_{f}")).alias("state"))
    previous = F.coalesce(F.lag("state").over(within), "earlier")
    changes = states.withColumn("previous", previous).filter(
        F.col("state").isNotNull() & ~F.col("state").eqNullSafe(F.col("previous"))).select(PART, "id", "at", "state")

    after = ordered.carried(changes, {"next_part_at": F.min("at")}, lambda name: F.last(name, ignorenulls=True),
                            from_later=True)
    spans = changes.join(after, [PART, "id"], "left").select(
        "id", F.col("at").alias("valid_from"),
        F.coalesce(F.lead("at").over(within), "next_part_at").alias("valid_to"), "state.*")
    tied = tied_rows(listings, "id", "scraped_at").select("id").distinct()
    return spans.join(tied, "id", "left_anti")
