"""Words of many texts at once, as numbers, so that arrays can do the work per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Text number ``k`` has the words ``codes[starts[k]:starts[k + 1]]``, each a place in ``distinct``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    def total(self, value: np.ndarray) -> np.ndarray:
        """Sum of ``value``, one number per distinct word, over each text's words."""
        return sums(value[self.codes], self.starts)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``; empty groups have 0."""
    before = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return before[starts[1:]] - before[starts[:-1]]


def split_words(texts: pa.Array) -> Words:
    """Runs of characters other than ASCII white space; a null text has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    # White space at either end of a text leaves an empty string there.
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        words = words.filter(pa.array(filled))
        starts = np.concatenate([[0], np.cumsum(filled)])[starts]
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts, coded.dictionary)
