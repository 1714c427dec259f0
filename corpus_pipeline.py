"""From raw documents to training sequences: drop toxic texts and copies, mask secrets, pack.

``STAGES`` can run one by one: each takes the session, the documents that the
stage before kept, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import exact_copies, packing, secrets, similar_documents, toxicity
from tabprep.llm.corpus import read_corpus, tokenizer_file
from tabprep.session import Scratch


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones does not find toxic."""
    labelled = toxicity.labelled_texts(docs, read_corpus(spark, tables_dir, "labels"), "toxic", F.lit(True))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text but for blanks."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that similarity links."""
    return similar_documents.drop_similar_documents(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked and their length counted anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of equal length."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode("utf-8"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; what a stage keeps is written before the next one starts."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_corpus(spark, tables_dir)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
    return docs
