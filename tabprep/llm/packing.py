"""Packing documents into fixed-length token sequences with the sum-of-squares rule.

Each document is tokenised and closed with an end id.  Documents longer than a
sequence are cut; every piece then goes where the sum of squared counts of open
sequences per remaining gap becomes smallest.  The rule keeps gaps of many sizes
on hand, so later pieces keep finding a gap that they close exactly.

Every task packs the rows it reads, in one pass and without a shuffle.  Its state
is one counter and one list of sequence numbers per gap.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tabprep.llm.corpus import id_and_text, with_id

SEQUENCE_TOKENS = 2048
END_ID = 0
# Distinct words whose ids one task remembers before it starts afresh, and the longest such word.
REMEMBERED_WORDS = 500_000
REMEMBERED_CHARS = 64

PIECE_FIELDS = "piece int, start long, length long, sequence_id long, offset long, ids binary"


class WordEncoder(dict):
    """Token ids of words, as little-endian uint32 bytes; a word is encoded when first asked for.

    The tokenizer never joins text across a blank or line break, so the ids of a
    text are those of its words in a row.
    """

    # Letters whose lower case depends on their neighbours or has several characters.
    _folds_apart = re.compile("[\u0130\u03a3]")

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._byte_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._parts: dict[str, bytes] = {}
        self._remembered = remembered

    def encode(self, text: str) -> bytes:
        if len(self) > self._remembered:
            self.clear()
            self._parts.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        # Case does not matter to the tokenizer; it is folded where folding each letter alone gives the same.
        if word.isascii():
            folded = word.lower()
        elif is_normalized("NFC", word) and not self._folds_apart.search(word):
            folded = word.lower()
        else:
            folded = word
        stem = folded.rstrip(",.")
        if folded is not word and len(stem) < len(folded) and stem[-1:].isalpha():
            # After a letter, closing commas and stops are tokens of their own.
            ids = self._part(stem) + self._part(folded[len(stem):])
        else:
            ids = self._part(folded)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if part.isalpha() and part.islower() and is_normalized("NFC", part):
                # Such letters are one word of the model, which knows each byte by a letter of its own.
                letters = part if part.isascii() else self._byte_letters(part)[0][0]
                found = [t.id for t in self._model.tokenize(letters)]
            else:
                found = self._tokenizer.encode(part, add_special_tokens=False).ids
            ids = array("I", found).tobytes()
            if len(part) <= REMEMBERED_CHARS:
                self._parts[part] = ids
        return ids


class SumOfSquaresPacker:
    """Places pieces one by one into sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._count = np.zeros(capacity + 1, dtype=np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes the piece and the piece's offset in it."""
        count, capacity = self._count, self.capacity
        # Change of the sum for using gap g = size + h, which leaves gap h.
        change = 2 * (count[: capacity - size + 1] - count[size:]) + 2
        change[0] -= 1
        change[-1] -= 1
        usable = count[size:] > 0
        usable[-1] = True  # a new sequence
        left = int(np.where(usable, change, np.iinfo(np.int64).max).argmin())
        gap = left + size
        if gap == capacity:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self._open[gap].pop()
            count[gap] -= 1
        if left:
            self._open[left].append(sequence)
            count[left] += 1
        return sequence, capacity - gap


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``tokenizer_json`` is the content of a ``tokenizers`` file.  ``start`` counts
    the document's ids before the piece, ``offset`` those before it in sequence
    ``sequence_id``, and ``ids`` holds its ids as little-endian uint32 numbers.
    A null or empty text is the end id alone; repeated rows are packed each, and a
    table without rows gives none.  Within a batch of rows the longest pieces are
    placed first.
    """
    schema = with_id(docs, id_col, PIECE_FIELDS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer_json), SumOfSquaresPacker(capacity)
        first_sequence = TaskContext.get().partitionId() << 36
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    pieces.append((row, piece, start // 4, ids[start : start + 4 * capacity]))
            pieces.sort(key=lambda p: -len(p[3]))
            places = [packer.place(len(p[3]) // 4) for p in pieces]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([p[0] for p in pieces], pa.int64())),
                pa.array([p[1] for p in pieces], pa.int32()),
                pa.array([p[2] for p in pieces], pa.int64()),
                pa.array([len(p[3]) // 4 for p in pieces], pa.int64()),
                pa.array([first_sequence + sequence for sequence, _ in places], pa.int64()),
                pa.array([offset for _, offset in places], pa.int64()),
                pa.array([p[3] for p in pieces], pa.binary()),
            ], names=schema.fieldNames())

    return id_and_text(docs, id_col, text_col).mapInArrow(pack, schema)
