"""Stretches of a text in which the same words come again and again at a fixed distance.

A stretch with period ``p`` that is at least three periods long covers two
neighbouring steps of the grid 0, p, 2p, ..., so only words on the grid of each
period are compared, which is about ``n log n`` comparisons for ``n`` words.
From there, common prefixes of suffixes give both ends of the stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.llm.common_prefixes import CommonPrefixes
from docharvest.llm.text_words import split_words, sums

#: A run has at least so many words, and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Grid places that are extended together.
TOGETHER = 1 << 18


def _grid(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods where three words in a row on the period's grid are equal, many at a time."""
    found, waiting = [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        on_grid = codes[::period]
        same = on_grid[1:] == on_grid[:-1]
        at = np.flatnonzero(same[1:] & same[:-1]) * period
        if len(at):
            found.append((at, np.full(len(at), period)))
            waiting += len(at)
        if waiting >= TOGETHER:
            yield tuple(np.concatenate(x) for x in zip(*found))
            found, waiting = [], 0
    if found:
        yield tuple(np.concatenate(x) for x in zip(*found))


def find_runs(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of some texts, in order.

    Text number ``k`` is ``codes[starts[k]:starts[k + 1]]``, of numbers from 0;
    starts of runs count over all texts.  A run has its smallest period and
    can't be made longer.
    """
    none = np.zeros(0, np.int64)
    lengths = np.diff(starts)
    if not len(codes) or lengths.max() < LEAST_WORDS:
        return none, none, none
    # Each text ends with a number of its own, so nothing is equal across texts.
    ends = np.arange(len(lengths)) + int(codes.max()) + 2
    closed = np.insert(codes + 1, starts[1:], ends)
    prefixes = CommonPrefixes(closed)
    found = []
    for at, period in _grid(closed, int(lengths.max())):
        equal = prefixes(at, at + period)
        # From the first grid place in a run, the words are equal for more than one period.
        good = equal >= np.maximum(period + 1, LEAST_WORDS + 1 - 2 * period)
        at, period, end = at[good], period[good], (at + period + equal)[good]
        first = np.ones(len(at), bool)
        first[1:] = (end[1:] != end[:-1]) | (period[1:] != period[:-1])
        at, period, end = at[first], period[first], end[first]
        # The run begins less than a period before: halve the range of steps back.
        back, over = np.zeros(len(at), np.int64), np.minimum(period, at + 1)
        while len(at) and (over - back).max() > 1:
            middle = (back + over) // 2
            fits = prefixes(at - middle, at - middle + period) >= middle
            back, over = np.where(fits, middle, back), np.where(fits, over, middle)
        start = at - back
        good = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append((start[good], (end - start)[good], period[good]))
    if not found:
        return none, none, none
    start, length, period = (np.concatenate(x) for x in zip(*found))
    # A run also has every multiple of its period that is short enough.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    start -= np.searchsorted(starts[1:] + np.arange(1, len(starts)), start, side="right")
    return start[order], length[order], period[order]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    start, length, period = find_runs(words.codes, words.starts)
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.cumsum(change[:-1]) > 0
    n_dropped = sums(dropped, words.starts)
    collapsed = []
    for k, text in enumerate(texts.cast(pa.binary())):
        own = (text.as_py() or b"").split()
        if n_dropped[k]:
            own = [own[i] for i in np.flatnonzero(~dropped[words.starts[k] : words.starts[k + 1]])]
        collapsed.append(b" ".join(own))
    first = np.searchsorted(start, words.starts)
    in_text = start - words.starts[np.searchsorted(words.starts, start, side="right") - 1]
    rows = pa.StructArray.from_arrays([pa.array(x) for x in (in_text, length, period)], fields=list(_RUNS.value_type))
    runs = pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows)
    return pa.StructArray.from_arrays([pa.array(np.diff(words.starts)), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``n_words``, its ``runs`` and the text without their repeats.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` are ``(start, length, period)`` by start and period.  ``collapsed``
    keeps the first period of each run and all words outside, joined by one
    blank; a word that lies behind the first period of any run goes.  Each text
    is judged on its own, however long, so repeated rows get equal results.
    Null and empty texts have no words, no runs and an empty ``collapsed``.
    """
    judged = F.arrow_udf(_collapse, "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    rows = in_small_batches(docs).select(F.struct("*").alias("row"), judged(F.col(text_col)).alias("judged"))
    return rows.select("row", "judged.*")
