"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The documents lie in a few shards that are scanned in a circle.  Words are counted
from the start.  A phrase is counted from the scan on at which both phrases that it
consists of but for one word have reached the threshold, and until each shard has
been scanned once; so phrases of all lengths are counted side by side, and few
rare ones.

While the circle runs, phrases are numbers made of their hashes, and tasks know the
frequent ones by one bit in a table of fixed size.  A last scan counts the phrases
with such a bit by their text.  Phrases that share a number or a bit with a frequent
one are counted in vain but change nothing, so all counts are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import Scratch, work_dir

SHARDS = 2
LENGTHS = (1, 2, 3)
# Bits of the table of frequent phrases, one table for each length.
SLOTS = 1 << 25
BITMAP_BITS = 1 << 15  # of one of Spark's bitmaps
# Texts of a language are counted in groups of about this many bytes.
GROUP_BYTES = 1 << 21
# Ranking a language first takes the best of this many parts of its phrases.
RANK_PARTS = 128

COUNT_FIELDS = "lang string, words int, phrase string, n long"
# A phrase's number: a hash, above it the number of words, above that the scan that first counted it.
HASH_BITS = 40
SCAN_BITS = HASH_BITS + 2

# Pieces end at punctuation and line breaks; tabs are blanks.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(_PIECE_ENDS + b"\t", b"\n" * len(_PIECE_ENDS) + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PhraseText:
    """Some texts of one language as numbered words, and where phrases of each length start."""

    def __init__(self, lang: str, texts: list[bytes]):
        joined = b"\n " + b"\n".join(texts).lower().translate(_FOLD).replace(b"\n", b" \n ") + b" "
        ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        encoded = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).dictionary_encode()
        self.words = [w[:-1] for w in encoded.dictionary.to_pylist()]
        numbers = encoded.indices.to_numpy()
        if b"" in self.words:
            numbers = numbers[numbers != self.words.index(b"")]
        self.numbers = numbers.astype(np.int64)
        # Number 0 stands for the end of a piece.
        is_word = self.numbers != 0
        names = np.array([xxhash.xxh64_intdigest(w, 7) for w in self.words], dtype=np.uint64)
        hashes = (names ^ np.uint64(xxhash.xxh64_intdigest(lang)))[self.numbers]
        size = len(self.numbers)
        self.starts = [is_word, is_word[:-1] & is_word[1:], is_word[:-2] & is_word[1:-1] & is_word[2:]]
        pairs = (hashes[:-1] * _MIX + hashes[1:]) * _MIX
        triples = (pairs[: max(0, size - 2)] + hashes[2:]) * _MIX
        self.hashes = [(h >> np.uint64(64 - HASH_BITS)).astype(np.int64) for h in (hashes, pairs, triples)]

    def frequent(self, length: int, bits: np.ndarray) -> np.ndarray:
        """For each place whether the phrase of this length that starts there has its bit set."""
        slots = self.hashes[length - 1] & (SLOTS - 1)
        return (bits[length - 1][slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    def scan(self, step: int, known: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Numbers of all phrases that are due; ``known`` holds the tables of the last circle, latest last.

        A phrase is due if both its parts are frequent now, unless they already
        were a full circle ago.
        """
        for length in LENGTHS:
            since = np.full(len(self.hashes[length - 1]), -1)
            for age, bits in enumerate(reversed(known)):
                if length == 1:
                    active = np.full(len(since), step - age >= 0)
                else:
                    parts = self.frequent(length - 1, bits)
                    active = parts[:-1] & parts[1:]
                since[active] = step - age
            due = self.starts[length - 1] & (since > step - len(known) + 1)
            yield self.hashes[length - 1][due] + (length << HASH_BITS) + (since[due] << SCAN_BITS)

    def phrases(self, bits: np.ndarray) -> Iterator[tuple[int, list[str], np.ndarray]]:
        """By length, the distinct phrases with their bit set and how often each occurs."""
        for length in LENGTHS:
            at = np.flatnonzero(self.starts[length - 1] & self.frequent(length, bits))
            parts = [self.numbers[at + i] for i in range(length)]
            keys = parts[0]
            for part in parts[1:]:
                keys = np.unique(keys, return_inverse=True)[1] * len(self.words) + part
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            yield length, [b" ".join([self.words[i] for i in p]).decode("utf-8") for p in zip(*[p[first] for p in parts])], n


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, PhraseText]]:
    """The texts of each language in groups."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= GROUP_BYTES:
                yield lang, PhraseText(lang, waiting.pop(lang))
                del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, PhraseText(lang, texts)


def _pack(tables: list[np.ndarray]) -> bytes:
    """Tables of frequent phrases for the way to the tasks; most bits are zeros or as in the table before."""
    return zlib.compress(np.stack(tables).tobytes(), 1)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(count, -1, SLOTS // 8)


def _scan(shard: DataFrame, step: int, tables: list[np.ndarray]) -> DataFrame:
    """Counts of all phrases that are due in one shard, by number."""
    # What triples are frequent does not matter to a scan.
    packed, kept = _pack([table[:2] for table in tables]), len(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = list(_unpack(packed, kept))
        for _, text in _texts(batches):
            for due in text.scan(step, known):
                numbers, n = np.unique(due, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(n)], names=["number", "n"])

    return shard.mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))


def _mark_frequent(counts: DataFrame, bits: np.ndarray, least: int) -> np.ndarray:
    """``bits`` with those of the phrases that have reached the threshold; bitmaps of fixed size reach the driver."""
    slot = F.col("number").bitwiseAND(SLOTS - 1)
    frequent = counts.groupBy("number").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    maps = frequent.groupBy(F.shiftright("number", HASH_BITS).bitwiseAND(3).alias("words"), F.floor(slot / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(slot % BITMAP_BITS).alias("bits"))
    bits = bits.copy()
    for row in maps.collect():
        found = np.frombuffer(row["bits"], dtype=np.uint8)
        bits[row["words"] - 1, row["part"] * BITMAP_BITS // 8 :][: len(found)] |= found
    return bits


def phrase_counts(texts: DataFrame, least: int, shards: int = SHARDS) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of all phrases that occur ``least`` times; the number of words under ``words = 0``.

    ``texts`` has columns ``lang`` and ``text``.
    """
    spark = texts.sparkSession
    scratch, folder = Scratch(spark, "phrase-counts"), work_dir(spark, "phrase-shards")
    texts.withColumn("shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").option(
        "compression", "zstd").parquet(folder)
    source = spark.read.schema("lang string, text string, shard long").parquet(folder)
    step, scans = 0, []
    known = [np.zeros((len(LENGTHS), SLOTS // 8), dtype=np.uint8)] * (shards + 1)
    while step < shards or not np.array_equal(known[0][:2], known[-1][:2]):
        scans.append(scratch.keep(_scan(source.filter(F.col("shard") == step % shards).drop("shard"), step, known)))
        # Only phrases that were counted in this scan can reach the threshold now.
        recent = reduce(DataFrame.unionByName, scans[-shards:]).filter(F.shiftright("number", SCAN_BITS) > step - shards)
        known = [*known[1:], _mark_frequent(recent, known[-1], least)]
        step += 1
    packed = _pack(known[-1:])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _unpack(packed, 1)[0]
        for lang, text in _texts(batches):
            for length, phrases, n in [(0, [""], np.array([text.starts[0].sum()])), *text.phrases(bits)]:
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), length, np.int32)),
                    pa.array(phrases, pa.string()), pa.array(n.astype(np.int64))], names=["lang", "words", "phrase", "n"])

    named = source.drop("shard").mapInArrow(name, COUNT_FIELDS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return scratch.keep(named.filter((F.col("n") >= least) | (F.col("words") == 0)))


def _part(phrase: Column, first: int, words: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, top: int = 2000,
                      shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how firmly they hold together.

    Letters A to Z are lower-cased; phrases do not cross punctuation or line
    breaks.  A phrase that occurs ``a`` times, ``least`` or more, is cut where
    ``score = floor(1000000 * a * a / (l * r))`` is lowest, ``l`` and ``r`` being the
    counts of both parts.  It is left out if at least half of its occurrences lie
    in one longer frequent phrase.  Returns ``lang``, ``rank`` from 1, ``phrase``,
    ``a``, ``l``, ``r``, the language's number of words ``n``, and ``score``, ties ranked by
    ``a`` and then by the phrase's bytes.

    A null language counts as ``und`` and a null text as empty; repeated rows
    count each time.  Without frequent phrases, and for an empty table, the result
    is empty.  Other columns have no effect.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = phrase_counts(texts, least, shards)
    totals = counts.filter("words > 0").withColumnRenamed("n", "a")
    sizes = counts.filter("words = 0").select("lang", "n")

    phrases = totals.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    phrases = phrases.select("lang", "words", "phrase", "a", "k", _part(F.col("phrase"), F.lit(1), F.col("k")).alias("left"),
                             _part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        phrases = phrases.join(totals.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) * 1000000 div "
                   "(cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    cuts = phrases.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = totals.filter("words = 3").select("lang", F.explode(F.array(_part(F.col("phrase"), F.lit(1), F.lit(2)), _part(
        F.col("phrase"), F.lit(2), F.lit(2)))).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = cuts.join(longer, ["lang", "phrase"], "left").filter("inside IS NULL OR 100 * inside < 50 * a")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of a language are among the best of its parts, so no task ranks all its phrases.
    first = Window.partitionBy("lang", "part").orderBy(*order)
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    ranked = ranked.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
