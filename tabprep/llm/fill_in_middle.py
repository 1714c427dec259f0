"""Reordering texts so that a model learns to fill in their middle.

A text is cut after two randomly drawn lines into prefix, middle and suffix, and
written with markers between them, as prefix-suffix-middle or suffix-prefix-middle:

    psm: <P>prefix<S>suffix<M>middle        spm: <S>suffix<P>prefix<M>middle

All texts of a batch are moved at once.  Every part of every text has one
displacement, the distance between its place in the batch and in the output.  The
displacements are written as differences where they change, their running sum
gives each byte its target, and one scatter builds all outputs.  Restoring finds
the markers, derives the same displacements and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.corpus import id_and_text, with_id

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a marker
# Texts are moved in groups of about this many bytes; a longer text forms its own group.
GROUP_BYTES = 1 << 22

FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


def _groups(texts: pa.StringArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` with their joined bytes and the offset of each text in them."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + GROUP_BYTES, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _targets(starts: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes where it goes, if the part from ``starts[i]`` on goes to ``places[i]``.

    ``starts`` is sorted; of parts that start together only the last has bytes.
    """
    shifts = np.zeros(size + 1, dtype=np.int64)
    np.add.at(shifts, starts, np.diff(places - starts, prepend=0))
    return np.cumsum(shifts[:size]) + np.arange(size)


def _markers(data: np.ndarray) -> np.ndarray:
    """Where a marker starts."""
    if len(data) < MARK:
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]))
    return at[np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]


def _row_of(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, places, "right") - 1


def rearrange(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, wanted: np.ndarray, suffix_first: np.ndarray):
    """Cut and reorder joined texts; ``draws`` holds two random numbers for each.

    Returns the line counts, whether each text was reordered, the characters of
    its prefix and middle, and the joined outputs with their offsets.
    """
    starts, ends, size = offsets[:-1], offsets[1:], len(data)
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, offsets)  # line breaks before each text
    lines = np.diff(before)
    has_text = ends > starts
    open_line = has_text.copy()
    open_line[has_text] = data[ends[has_text] - 1] != 10
    n = lines + open_line

    marks = _markers(data)
    rows = _row_of(marks, offsets)
    moved = wanted & has_text
    moved[rows[marks + MARK <= ends[rows]]] = False

    def after_lines(k: np.ndarray) -> np.ndarray:
        """The place after the first ``k`` lines."""
        at = ends.copy()
        inner = (k > 0) & (k <= lines)
        at[inner] = breaks[before[:-1][inner] + k[inner] - 1] + 1
        return np.where(k == 0, starts, at)

    drawn = np.sort(draws % (n + 1)[:, None].astype(np.uint64), axis=1).astype(np.int64)
    first, second = after_lines(drawn[:, 0]), after_lines(drawn[:, 1])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    lengths = np.diff(offsets) + 3 * MARK * moved
    out_offsets = np.concatenate([[0], np.cumsum(lengths)])
    out_starts = out_offsets[:-1]
    prefix, suffix = first - starts, ends - second
    psm = moved & ~suffix_first
    spm = moved & suffix_first
    # Where each part goes; a text that is left alone is moved as a whole.
    to_prefix = out_starts + np.where(psm, MARK, np.where(spm, 2 * MARK + suffix, 0))
    to_middle = np.where(moved, out_starts + 3 * MARK + prefix + suffix, to_prefix + prefix)
    to_suffix = np.where(psm, out_starts + 2 * MARK + prefix, np.where(spm, out_starts + MARK, to_middle + second - first))
    parts = np.column_stack([starts, first, second]).ravel()
    output = np.empty(out_offsets[-1], dtype=np.uint8)
    output[_targets(parts, np.column_stack([to_prefix, to_middle, to_suffix]).ravel(), size)] = data
    for mark, places in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i, byte in enumerate(mark):
            output[places[moved] - MARK + i] = byte
    return n, moved, chars[first] - chars[starts], chars[second] - chars[first], output, out_offsets


def put_back(data: np.ndarray, offsets: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The joined original texts of joined outputs, and their offsets; ``moved`` tells the reordered ones."""
    marks = _markers(data)
    marks = marks[moved[_row_of(marks, offsets)]].reshape(-1, 3)
    kinds = data[marks + 1]
    rows = np.flatnonzero(moved)
    part_ends = np.column_stack([marks[:, 1:], offsets[1:][rows]])
    order = np.argsort(np.select([kinds == PREFIX[1], kinds == MIDDLE[1]], [0, 1], 2), axis=1)
    starts, sizes = (np.take_along_axis(a, order, axis=1) for a in (marks + MARK, part_ends - marks - MARK))
    text_offsets = np.concatenate([[0], np.cumsum(np.diff(offsets) - 3 * MARK * moved)])
    # For each text its parts in their original order: where they lie in the text and in the output.
    place = np.repeat(text_offsets[:-1, None], 3, axis=1)
    source = np.repeat(offsets[:-1, None], 3, axis=1)
    place[rows] += np.column_stack([np.zeros(len(rows), np.int64), np.cumsum(sizes, axis=1)[:, :2]])
    source[rows] = starts
    return data[_targets(place.ravel(), source.ravel(), text_offsets[-1])], text_offsets


def _draw(id_col: str, seed: int, number: int) -> Column:
    """One of the random numbers of a document: 32 bits of the digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """The id column, the number of lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are reordered, and of those ``suffix_first_percent``
    as suffix-prefix-middle.  The choice and the cuts depend on seed and id only
    (a null id counts as empty), so repeated rows give the same result.  Null
    texts count as empty.  Empty texts, and texts that contain a marker
    themselves, stay as they are: their form is ``plain`` and their part sizes
    are null.  An empty table gives an empty one.
    """
    schema = with_id(docs, id_col, FIELDS)
    source = id_and_text(docs, id_col, text_col, _draw(id_col, seed, 1), _draw(id_col, seed, 2),
                         _draw(id_col, seed, 3) % 100 < percent, _draw(id_col, seed, 4) % 100 < suffix_first_percent)

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.column_stack([batch.column(i).to_numpy() for i in (2, 3)]).astype(np.uint64)
            wanted, suffix_first = (batch.column(i).to_numpy(zero_copy_only=False) for i in (4, 5))
            for first, last, data, offsets in _groups(batch.column(1)):
                rows = slice(first, last)
                n, moved, prefix, middle, output, ends = rearrange(data, offsets, draws[rows], wanted[rows], suffix_first[rows])
                form = np.where(moved, np.where(suffix_first[rows], "spm", "psm"), "plain")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[rows], pa.array(n), pa.array(form), pa.array(prefix, mask=~moved),
                    pa.array(middle, mask=~moved), _text_array(output, ends)], names=schema.fieldNames())

    return source.mapInArrow(arrange, schema)


def restore_texts(arranged: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """``arranged`` with ``restored``: the exact text that each output was made from."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        moved = np.array(forms.to_pylist(), dtype=object) != "plain"
        parts = [_text_array(*put_back(data, offsets, moved[first:last])) for first, last, data, offsets in _groups(outputs)]
        return pa.concat_arrays(parts or [outputs])

    return arranged.withColumn("restored", restore(F.col(output_col), F.col(form_col)))
