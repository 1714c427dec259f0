"""Exact copies of texts, found by splitting documents on successive bytes.

Documents are dealt into groups by their first bytes, groups of several by the
bytes that follow, and so on, until a document is alone or its text has ended.
Those that end together in one group are equal; no digest takes part.  The runs
of bytes grow, so even very long texts need few rounds, and after the first one
only documents with company are looked at again.

Rows meet the sizes of their groups in a sort-merge join at every size of the
table: adaptive execution splits it when one group holds a large share of all
rows, and no task has to hold the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.session import Scratch

# Characters that do not count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"
# Bytes that the first round looks at, and how much longer each later run is than the one before.
FIRST_BYTES = 32
GROWTH = 16


def _plain(text: Column) -> Column:
    return F.translate(text, BLANKS, "").cast("binary")


def _resolved(docs: DataFrame, id_col: str, text_col: str, whole_rows: bool) -> DataFrame:
    """Every row with ``id``, ``sha``, ``keep_id``, ``group_size``, ``kept`` and, if asked for, ``row`` itself."""
    scratch = Scratch(docs.sparkSession, "exact-copies")
    rest = [F.struct(*[c for c in docs.columns if c != text_col]).alias("rest")] if whole_rows else []
    carried = ["rest"] if whole_rows else []
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *rest)
    rows = rows.withColumn("head", F.substring(_plain(text), 1, FIRST_BYTES))
    shared = scratch.keep(rows.groupBy(F.col("head").alias("shared")).count().filter("count > 1").select("shared"))
    crowded = F.col("shared").isNotNull()
    state = scratch.keep(rows.join(shared.hint("merge"), F.col("head") == F.col("shared"), "left").select(
        F.monotonically_increasing_id().alias("row_no"), "id", *carried,
        F.col("text") if whole_rows else F.when(crowded, text).alias("text"),
        F.char_length(text).alias("chars"), F.sha2(_plain(text), 256).alias("sha"), F.col("shared").alias("team"),
        (~crowded).alias("done"), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")))
    rounds, seen, width = [state.filter("done")], FIRST_BYTES, FIRST_BYTES * GROWTH
    while True:
        going = state.filter("not done")
        if going.isEmpty():
            break
        going = going.select("row_no", "id", *carried, "text", "chars", "sha", "team",
                             F.substring(_plain(text), seen + 1, width).alias("digit"),
                             (F.octet_length(_plain(text)) <= seen + width).alias("ended"))
        best = F.min(F.struct((-F.col("chars")).alias("fewer"), "id", "row_no"))
        teams = scratch.keep(going.groupBy("team", "digit", "ended").agg(
            F.count("*").alias("members"), F.min("row_no").alias("first"), best.alias("best")).filter("members > 1"))
        teams = teams.select(F.col("team").alias("t"), F.col("digit").alias("d"), F.col("ended").alias("e"), "members", "first", "best")
        alone = F.col("members").isNull()
        done = alone | F.col("ended")
        same_team = (F.col("team") == F.col("t")) & (F.col("digit") == F.col("d")) & (F.col("ended") == F.col("e"))
        joined = going.join(teams.hint("merge"), same_team, "left")
        state = scratch.keep(joined.select(
            "row_no", "id", *carried, F.col("text") if whole_rows else F.when(~done, F.col("text")).alias("text"), "chars", "sha",
            F.col("first").cast("string").cast("binary").alias("team"), done.alias("done"),
            F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            (alone | (F.col("best.row_no") == F.col("row_no"))).alias("kept")))
        rounds.append(state.filter("done"))
        seen, width = seen + width, width * GROWTH
    columns = ["id", *carried, *(["text"] if whole_rows else []), "sha", "keep_id", "group_size", "kept"]
    result = rounds[0].select(*columns)
    for found in rounds[1:]:
        result = result.unionByName(found.select(*columns))
    return result


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of those with an equal text stays.

    Texts are equal when they are so without blanks and line breaks; a null text
    counts as empty.  The longest original text stays, of those the one with the
    smallest id (a null id comes first), and of repeated rows any one.  Returns the
    id column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of
    the text without blanks.
    """
    return _resolved(docs, id_col, text_col, whole_rows=False).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as ``find_exact_copies`` says."""
    kept = _resolved(docs, id_col, text_col, whole_rows=True).filter("kept")
    return kept.select(*[F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`").alias(c) for c in docs.columns])
