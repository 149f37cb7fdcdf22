"""Fill-in-the-middle training texts: a middle part moves to the end, behind what surrounds it.

One match of a repeated group cuts the whole text into units.  The ``regex``
library keeps where each repetition ended, so the number of units and both
cuts are read off the match.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Any character, line ends included.
CHARACTER = r"(?s:.)"


@dataclass(frozen=True)
class FillInMiddle:
    """How texts are cut and put together again.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these
    with the suffix in front.  ``unit`` is the pattern of what is never cut;
    text that it doesn't match to the end stays plain.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    percent: int = 90
    suffix_first: int = 20
    unit: str = CHARACTER
    seed: int = 1

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        if len({*marks, ""}) < 4 or any(a[-k:] == b[:k] for a in marks for b in marks for k in range(1, len(a) + (a != b)) if k <= len(b)):
            raise ValueError(f"marks must differ, and none may begin as another ends: {marks}")

    def arrange(self, text: str, draws: tuple[int, int, int, int]) -> dict:
        """The training text of ``text``; ``draws`` are random numbers that choose both cuts and the form."""
        found = regex.fullmatch(f"({self.unit})*", text)
        ends = found.ends(1) if found else []
        n = len(ends)
        marked = self.prefix in text or self.suffix in text or self.middle in text
        if not n or marked or draws[2] % 100 >= self.percent:
            return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
        first, last = (ends[k - 1] if k else 0 for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
        before, middle, after = text[:first], text[first:last], text[last:]
        if draws[3] % 100 < self.suffix_first:
            form, output = "spm", f"{self.suffix}{after}{self.prefix}{before}{self.middle}{middle}"
        else:
            form, output = "psm", f"{self.prefix}{before}{self.suffix}{after}{self.middle}{middle}"
        return {"n": n, "form": form, "prefix_chars": first, "middle_chars": last - first, "output": output}

    def restore(self, output: str, form: str) -> str:
        """The text that ``output`` was made of."""
        if form == "plain":
            return output
        first, second = (self.prefix, self.suffix) if form == "psm" else (self.suffix, self.prefix)
        one, _, rest = output.removeprefix(first).partition(second)
        two, _, middle = rest.partition(self.middle)
        return one + middle + two if form == "psm" else two + middle + one


_ARRANGED = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
_ARROW = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def fill_in_middle(text: Column, key: Column, how: FillInMiddle = FillInMiddle()) -> Column:
    """``(n, form, prefix_chars, middle_chars, output)`` of a text cut at two places.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it was, if it is empty, holds one of the marks or
    wasn't drawn.  What is drawn depends on ``how.seed`` and ``key`` alone, so a
    repeated run or task gives the same texts; rows with equal keys are cut
    alike, a null key counts as an empty one and a null text as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)

    def arrange(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = []
        for one, digest in zip(texts, digests):
            number = int(digest.as_py()[:32], 16)
            rows.append(how.arrange(one.as_py() or "", tuple(number >> shift & 0xFFFFFFFF for shift in (96, 64, 32, 0))))
        return pa.array(rows, _ARROW)

    return F.arrow_udf(arrange, _ARRANGED)(text, digest)


def restore_text(output: Column, form: Column, how: FillInMiddle = FillInMiddle()) -> Column:
    """The original text of each training text."""

    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([how.restore(o.as_py(), f.as_py()) for o, f in zip(outputs, forms)], pa.string())

    return F.arrow_udf(restore, "string")(output, form)
