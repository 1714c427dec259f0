"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import (
    byte_pairs, collocations, exact_copies, fill_in_middle, main_text, neighbours, packing, personal_data, quality,
    repeated_passages as passages, secrets, similar_documents as similar, toxicity,
)
from tabprep.llm.corpus import read_corpus, tokenizer_file
from tabprep.llm.spans import count_kind, spell


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as pieces of sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_corpus(spark, tables_dir), tokenizer_file("word_bpe_49k.json").decode("utf-8"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.decode_documents(byte_pairs.encode_documents(read_corpus(spark, tables_dir), ranks), ranks)
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out(id_col: str = "doc_id"):
    """A fifth of the ids, whose labels no model sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, from a model that never saw the held-out fifth of labels."""
    docs = read_corpus(spark, tables_dir)
    labelled = toxicity.labelled_texts(docs, read_corpus(spark, tables_dir, "labels"), "toxic", ~_held_out())
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled))
    return scores.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _span_report(found: DataFrame, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and all spans spelled out."""
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
                        F.sha2(spell(base).cast("binary"), 256).alias("base_sha256"), spell(F.col("spans")).alias("spans"), *more)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return _span_report(secrets.find_secrets(read_corpus(spark, tables_dir)), ("assign", "access", "hex"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds addresses, phone, card and account numbers, and how sure each find is."""
    found = personal_data.find_personal_data(read_corpus(spark, tables_dir))
    return _span_report(found, ("email", "ip", "card", "phone"), F.col("spans.score").alias("scores"))


def exact_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those that have the same text but for blanks."""
    return exact_copies.find_exact_copies(read_corpus(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.nearest_vectors(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to train on.

    Grades are 0 for poor texts, 1 for good ones that are toxic and 2 for the others;
    a document without the labels that decide this is not rated.
    """
    docs, labels = read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels")
    good_grade = F.when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    graded = labels.withColumn("grade", F.when(F.col("quality") == 0, 0).when(F.col("quality") > 0, good_grade))
    rated = toxicity.labelled_texts(docs, graded, "grade", ~_held_out(), quality.TRAINING_ROWS)
    model = quality.fit_grades(*quality.rated_features(rated))
    grades = quality.grade_documents(docs, model)
    good = F.get("at_least", F.lit(0))
    return grades.select("doc_id", "expected_grade", good.alias("p_good"), F.get("at_least", F.lit(1)).alias("p_clean"),
                         F.coalesce(good >= 0.5, F.lit(True)).alias("selected"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return similar.group_similar_documents(read_corpus(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share, and where they lie."""
    return passages.find_repeated_passages(read_corpus(spark, tables_dir))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is reordered to fill in its middle, with digests of the output and of the text rebuilt from it."""
    arranged = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(read_corpus(spark, tables_dir)))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           *[F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")])


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations.find_collocations(read_corpus(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = main_text.extract_main_text(read_corpus(spark, tables_dir, "pages"), "page_id", "html", "url")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
