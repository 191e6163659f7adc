"""Fill-in-the-middle order of training texts, and back.

A text is cut in three at random word boundaries and its middle moved to the
end, so that a model learns to fill gaps. All texts of a batch are moved at
once: the cuts give each part the distance it travels, a difference array
spreads these distances over all bytes, and one scatter builds the outputs.
The inverse reads the marks in an output and gathers the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marks before the prefix, the suffix and the middle.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
MARK_SIZE = 3
#: Order of the parts in each form: prefix first or suffix first.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Bytes of text that are moved at a time; a longer text is moved alone.
BYTES_AT_ONCE = 4_000_000

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LETTER_OF_MARK = np.isin(np.arange(256), [mark[1] for mark in MARKS.values()])


def find_marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, byte) of every mark that lies within one text."""
    if len(data) < MARK_SIZE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & _LETTER_OF_MARK[data[1:-1]])
    text = np.searchsorted(bounds, at, side="right") - 1
    within = at + MARK_SIZE <= bounds[text + 1]
    return text[within], at[within]


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bytes at which a unit begins: a word with the white space before it, or
    the white space that ends a text."""
    blank = _BLANK[data]
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    starts[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(starts)


def _distances(size: int, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """For each of ``size`` bytes the distance that its part moves; parts are in
    order, of those that start at the same byte all but the last are empty."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.cumsum(steps[:-1])


def _layout(form: np.ndarray, sizes: dict[str, np.ndarray], start: np.ndarray) -> dict[str, np.ndarray]:
    """Where each part's mark stands in outputs that begin at ``start``."""
    found = {part: start.copy() for part in MARKS}
    for name, order in ORDERS.items():
        at = start
        for part in order:
            found[part] = np.where(form == name, at, found[part])
            at = at + MARK_SIZE + sizes[part]
    return found


def move_middles(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, rate: int, suffix_first: int):
    """Outputs of the texts ``data[bounds[i]:bounds[i + 1]]``: their bytes and
    bounds, and per text the number of units, the form, and the code points of
    prefix and middle. ``draws`` holds four random numbers a text."""
    starts = unit_starts(data, bounds)
    first = np.searchsorted(starts, bounds)
    units = np.diff(first)
    low, high = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1).T
    form = np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm")
    form[(units == 0) | (draws[:, 2] % 100 >= rate)] = ""
    form[find_marks(data, bounds)[0]] = ""
    plain = form == ""

    begin, end = bounds[:-1], bounds[1:]
    starts = np.append(starts, 0)  # a cut after the last unit has no start to look up
    cuts = [np.where(plain | (cut == units), end, starts[np.minimum(first[:-1] + cut, len(starts) - 1)]) for cut in (low, high)]
    edges = [begin, *cuts, end]
    sizes = {part: b - a for part, a, b in zip(("prefix", "middle", "suffix"), edges, edges[1:])}
    new_bounds = np.append(0, np.cumsum(end - begin + np.where(plain, 0, MARK_SIZE * len(MARKS))))
    marks = _layout(form, sizes, new_bounds[:-1])
    skip = np.where(plain, 0, MARK_SIZE)
    moves = np.stack([marks[part] + skip - start for part, start in zip(sizes, edges)], axis=1)

    out = np.zeros(new_bounds[-1], np.uint8)
    out[np.arange(len(data)) + _distances(len(data), np.stack(edges[:3], axis=1).ravel(), moves.ravel())] = data
    for part, mark in MARKS.items():
        out[marks[part][~plain, None] + np.arange(MARK_SIZE)] = np.frombuffer(mark, np.uint8)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return out, new_bounds, units, form, points[cuts[0]] - points[begin], points[cuts[1]] - points[cuts[0]]


def restore_middles(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from which :func:`move_middles` made these outputs."""
    moved = np.flatnonzero(form != "")
    text, at = find_marks(data, bounds)
    at = at[form[text] != ""]
    if len(at) != len(MARKS) * len(moved) or (at[::len(MARKS)] != bounds[moved]).any():
        raise ValueError("an output doesn't hold the marks of its form")
    at = at.reshape(-1, len(MARKS))
    begin = {part: bounds[:-1].copy() for part in MARKS}
    size = {part: np.zeros(len(form), np.int64) for part in MARKS}
    size["prefix"] = np.where(form == "", np.diff(bounds), 0)
    ends = np.column_stack([at[:, 1:], bounds[moved + 1]])
    for name, order in ORDERS.items():
        own = form[moved] == name
        for i, part in enumerate(order):
            begin[part][moved[own]] = at[own, i] + MARK_SIZE
            size[part][moved[own]] = ends[own, i] - at[own, i] - MARK_SIZE
    parts = ("prefix", "middle", "suffix")
    sizes = np.stack([size[part] for part in parts], axis=1).ravel()
    places = np.append(0, np.cumsum(sizes))
    moves = np.stack([begin[part] for part in parts], axis=1).ravel() - places[:-1]
    return data[np.arange(places[-1]) + _distances(int(places[-1]), places[:-1], moves)], places[::len(parts)]


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty) and where each text begins and ends."""
    filled = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    whole = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return whole.cast(pa.string())


def _portions(bounds: np.ndarray):
    """(first, last) of runs of texts with about ``BYTES_AT_ONCE`` bytes."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BYTES_AT_ONCE, side="right")) - 1)
        yield first, last
        first = last


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add the fill-in-the-middle output of every text to its row.

    ``rate`` percent of the texts are cut, and ``suffix_first`` percent of
    these begin with the suffix; both draws and the cuts depend on ``seed`` and
    ``id_col`` only. New columns, which replace own ones of the same name:
    units (words of the text), form (``plain``: unchanged; ``psm``; ``spm``),
    prefix_chars and middle_chars (code points; null if plain) and output.

    Null texts are empty. Empty texts and texts that hold one of the marks are
    plain. Rows with equal or no number draw the same cuts. Texts are used
    whole, whatever their length, and all other columns are kept.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))

    @F.arrow_udf("units long, form string, prefix_chars long, middle_chars long, output string")
    def move(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        from claimsmith.llm import fill_in_middle as fim

        data, bounds = fim._texts(texts)
        numbers = drawn.flatten().to_numpy().reshape(-1, 4)
        parts = []
        for a, b in fim._portions(bounds):
            out, ends, units, form, prefix, middle = fim.move_middles(
                data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], numbers[a:b], rate, suffix_first)
            plain = form == ""
            parts.append(pa.StructArray.from_arrays(
                [pa.array(units, pa.int64()), pa.array(np.where(plain, "plain", form.astype("U5"))),
                 pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain),
                 fim._column(out, ends)], ["units", "form", "prefix_chars", "middle_chars", "output"]))
        return pa.concat_arrays(parts)

    moved = docs.withColumn("__moved", move(F.col(text_col), draws))
    names = ("units", "form", "prefix_chars", "middle_chars", "output")
    return moved.withColumns({name: F.col("__moved")[name] for name in names}).drop("__moved")


@F.arrow_udf(T.StringType())
def _restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    from claimsmith.llm import fill_in_middle as fim

    data, bounds = fim._texts(outputs)
    form = np.array([f if f in fim.ORDERS else "" for f in forms.to_pylist()], "U3")
    parts = []
    for a, b in fim._portions(bounds):
        parts.append(fim._column(*fim.restore_middles(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], form[a:b])))
    return pa.concat_arrays(parts)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``. An output
    without the marks of its form is an error."""
    return _restore(output, form)
