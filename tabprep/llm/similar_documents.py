"""Documents that share most of their word shingles, grouped by what links them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.shingles import MinHashBands, digests
from tabprep.llm.similar_runs import Cut, link_similar_runs
from tabprep.session import Scratch

# Two documents at the least similarity of 0.75 share no band key once in 290,000 pairs, closer ones less often.
BANDS, ROWS = 64, 6


def _whole_documents():
    bands = MinHashBands(BANDS, ROWS)

    def cut(hashes: np.ndarray) -> Cut:
        length = np.array([len(hashes)])
        distinct = np.unique(hashes)
        keys = bands.keys(distinct) if len(distinct) else np.zeros(0, np.int64)
        return Cut(np.array([0]), length, np.array([len(distinct)]), digests(hashes, np.array([0]), len(hashes)), [keys])

    return cut


def group_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its number of distinct shingles and its group of documents linked by similarity.

    Documents link when their sets of five-word shingles have a Jaccard similarity
    of 0.75 or more; ``component_id`` is the smallest id that links lead to.  A
    document of fewer words is one shingle, and one without words links with
    nothing and is its own component.  Letters A to Z count in either case.
    """
    found = link_similar_runs(docs, _whole_documents, id_col=id_col, text_col=text_col)
    scratch = Scratch(docs.sparkSession, "similar-documents")
    runs = found.runs.select("id", "size", "node")
    filled = runs.filter("size > 0")
    links = found.links.select(F.col("node").alias("n"), "component")
    rooted = scratch.keep(filled.join(links, F.col("node") == F.col("n"), "left").select(
        "id", "size", F.coalesce("component", "node").alias("root")))
    first = scratch.keep(rooted.groupBy(F.col("root").alias("r")).agg(F.min("id").alias("component_id")))
    grouped = rooted.join(first, F.col("root") == F.col("r")).select("id", "size", "component_id")
    everyone = grouped.union(runs.filter("size = 0").select("id", "size", F.col("id").alias("component_id")))
    return everyone.select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), "component_id")


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group that ``group_similar_documents`` finds: the one with the smallest id.

    Rows that share an id are one document, which goes only if another document
    stands for each of its rows.  Rows with a null id stay.
    """
    groups = group_similar_documents(docs, id_col, text_col)
    spared = F.min((F.col(id_col) != F.col("component_id")).cast("int"))
    gone = Scratch(docs.sparkSession, "similar-documents").keep(
        groups.groupBy(F.col(id_col).alias("gone")).agg(spared.alias("all")).filter("all = 1").select("gone"))
    return docs.join(gone.hint("merge"), F.col(id_col) == F.col("gone"), "left_anti")
