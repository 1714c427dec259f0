"""Byte-level byte-pair encoding and decoding.

A text is split into pieces by a pattern, and neighbouring parts of a piece are
merged in the order of their ranks.  A segment tree over the piece's byte
positions keeps the leftmost pair of lowest rank at its root; a merge changes at
most three positions, each in logarithmic time, so very long pieces stay cheap.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.corpus import id_and_text, with_id

# How texts are split before merging, in the syntax of the ``regex`` package.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

# Distinct words whose ids one task remembers before it starts afresh, and the longest such word.
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 64


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: again and again the leftmost pair of lowest rank is merged."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size = len(piece)
    after = list(range(1, size + 2))  # where the part that starts here ends
    before = list(range(-1, size))  # where the part before the one that starts here starts
    width = 1 << (size - 1).bit_length()
    none = len(ranks) * width + width
    # Leaf `width + i` is for the pair whose left part starts at byte i: its rank, then i.
    tree = [none] * (2 * width)
    find = ranks.get
    for i in range(size - 1):
        rank = find(piece[i : i + 2])
        if rank is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    while tree[1] < none:
        start = tree[1] & (width - 1)
        right = after[start]
        end = after[start] = after[right]
        # The pairs of the merged part change, and the right part's pair goes.
        left = before[start] if start else start
        tree[width + right] = tree[width + start] = none
        if end < size:
            before[end] = start
            rank = find(piece[start : after[end]])
            if rank is not None:
                tree[width + start] = rank * width + start
        if start:
            rank = find(piece[left:end])
            tree[width + left] = none if rank is None else rank * width + left
        # The three leaves climb to the root together and soon share their way.
        x, y, z = (width + left) >> 1, (width + start) >> 1, (width + right) >> 1
        while x:
            a, b = tree[2 * x], tree[2 * x + 1]
            tree[x] = a if a < b else b
            if y != x:
                a, b = tree[2 * y], tree[2 * y + 1]
                tree[y] = a if a < b else b
            if z != y:
                a, b = tree[2 * z], tree[2 * z + 1]
                tree[z] = a if a < b else b
            x, y, z = x >> 1, y >> 1, z >> 1
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class BytePairEncoder(dict):
    """Ids of words with the white space before them, as little-endian uint32 bytes.

    The split pattern lets white space join only what follows it, so the ids of a
    text are those of its words in a row, and each distinct word is merged once.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_WORDS):
        import regex

        super().__init__()
        self._ranks, self._remembered = ranks, remembered
        self._merged: dict[str, list[int]] = {}
        self._pieces = regex.compile(pattern.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]")
                                     .replace(r"\S", f"[^{WHITE_SPACE}]")).findall
        self._words = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall

    def encode(self, text: str) -> bytes:
        if len(self) > self._remembered:
            self.clear()
            self._merged.clear()
        return b"".join(map(self.__getitem__, self._words(text)))

    def __missing__(self, word: str) -> bytes:
        ids = array("I")
        for piece in self._pieces(word):
            # Words that differ in their punctuation share their other pieces.
            merged = self._merged.get(piece)
            if merged is None:
                merged = merge_pairs(piece.encode("utf-8"), self._ranks)
                if len(piece) <= REMEMBERED_CHARS:
                    self._merged[piece] = merged
            ids.extend(merged)
        found = ids.tobytes()
        if len(word) <= REMEMBERED_CHARS:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def encoder_for(rank_file: bytes) -> BytePairEncoder:
    """The encoder of a rank file; a Python worker keeps it, with the words it remembers, from task to task."""
    return BytePairEncoder(parse_ranks(rank_file))


@lru_cache(maxsize=1)
def tokens_of(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each id, kept like the encoder."""
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


def encode_documents(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``token_ids``: each text's ids as little-endian uint32 numbers.

    ``rank_file`` is the content of a ``.tiktoken`` file.  Special tokens in a text
    are ordinary text.  A null text counts as empty and has no ids; every row
    gives one, repeated rows too.
    """
    schema = with_id(docs, id_col, "token_ids binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(rank_file)
        for batch in batches:
            found = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=schema.fieldNames())

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, rank_file: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with column ``decoded``: the bytes that the ids stand for.

    They are those of the text itself.  Null ids give null.
    """

    @F.pandas_udf("binary")
    def decode(ids):
        tokens = tokens_of(rank_file)
        return ids.map(lambda found: None if found is None else b"".join(map(tokens.__getitem__, array("I", found))))

    return encoded.withColumn("decoded", decode(F.col(ids_col)))
