"""Text rules, fill-in-the-middle texts and periodic runs against brute force; all texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docharvest.llm.common_prefixes import CommonPrefixes
from docharvest.llm.fill_in_middle import FillInMiddle, fill_in_middle, restore_text
from docharvest.llm.jobs import run_digests
from docharvest.llm.periodic_runs import collapse_runs, find_runs
from docharvest.llm.tokenizer_fertility import judge_texts, measure_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ce di fo gu lan mer nis tor ven".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    out = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    for period in (1, 2, 7, 30):
        out.append(f"{prose(rng, 9)} {(prose(rng, period) + ' ') * (60 // period + 3)}{prose(rng, 9)}")
    line = prose(rng, 12)
    out += [f"{line}\n{prose(rng, 30)}\r\n{line}\n \n \n{line}", out[3], out[3], None, "", " \n\t", "<P> marked " * 9]
    out += ["a\x0bb\x0cc é ñ 漢字 \U0001f600 # $ % |", "x " * 5000, "é" * 40_000]
    return out


@pytest.fixture
def docs(spark, texts):
    # Ids repeat and are null for some; columns are named like those that the jobs compute.
    rows = [(None if k % 17 == 5 else k // 2, t, "en" if k % 3 else None, -1, "r", "k") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, row string, kept string")


def test_text_measures(docs, texts, spark):
    measured = docs.select("text", measure_texts(F.col("text"), os.environ["TOKENIZER_DIR"]).alias("m")).select("text", "m.*")
    for row in measured.collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        want = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row[1:6] == want
    assert measure_of("é" * 100, spark)["byte_share"] == 0
    assert measure_of("\U00012000\U00012001", spark)["byte_share"] > 0.5


def measure_of(text, spark):
    one = spark.createDataFrame([(text,)], "text string")
    return one.select(measure_texts(F.col("text"), os.environ["TOKENIZER_DIR"]).alias("m")).first()["m"]


def test_bands_reject_what_tokenizers_see_as_unusual(spark):
    rng = random.Random(5)
    good = [(k, prose(rng, 150), "en") for k in range(60)]
    # Random letters have fewer characters per token, and few different words little entropy.
    letters = "".join(chr(97 + k) for k in range(26))
    bad = [(100 + k, " ".join("".join(rng.choices(letters, k=9)) for _ in range(150)), "en") for k in range(3)]
    bad += [(200, " ".join(rng.choice("xq zj kv".split()) for _ in range(300)), "en")]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    judged = judge_texts(docs, os.environ["TOKENIZER_DIR"])
    kept = {r["doc_id"] for r in judged.where("kept").select("row.doc_id").collect()}
    assert kept == set(range(60))


def test_rules_on_odd_rows(docs, texts):
    judged = judge_texts(docs, os.environ["TOKENIZER_DIR"])
    assert judged.count() == len(texts)
    assert judged.where("row.row = 'r' and kept and (n_words < 20 or 100 * n_repeat_words > 30 * n_words)").count() == 0
    assert judge_texts(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_fill_in_middle(docs, texts):
    made = docs.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("m")).select("*", "m.*")
    rows = made.select("*", restore_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert [r["restored"] for r in rows] == [t or "" for t in texts]
    for r in rows:
        text = r["text"] or ""
        assert r["n"] == len(text)
        if not text or "<P>" in text:
            assert r["form"] == "plain"
        if r["form"] == "plain":
            assert (r["output"], r["prefix_chars"], r["middle_chars"]) == (text, None, None)
        else:
            assert r["output"].endswith("<M>" + text[r["prefix_chars"] :][: r["middle_chars"]])
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert docs.limit(0).select(fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_units_of_several_characters_stay_whole():
    how = FillInMiddle(unit=r"\S+\s*", percent=100, suffix_first=0)
    assert how.arrange("one two  three", (1, 2, 0, 0)) == {"n": 3, "form": "psm", "prefix_chars": 4, "middle_chars": 5, "output": "<P>one <S>three<M>two  "}
    assert how.arrange(" one", (1, 2, 0, 0))["form"] == "plain"  # the units don't cover the blank in front
    with pytest.raises(ValueError):
        FillInMiddle(prefix="<P<")


def runs_of(words):
    """All runs by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period) and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_periodic_runs(docs, texts):
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        words = WORD.findall(text or "")
        if len(words) == 5000:
            assert row["runs"] == [(0, 5000, 1)]
            continue
        want = runs_of(words)
        dropped = {i for start, period, length in want for i in range(start + period, start + length)}
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == want
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_runs(docs.limit(0)).count() == 0
    best = run_digests(docs).where("n_runs > 0").select("length", "period", "exponent_milli").collect()
    assert len(best) >= 5 and all(r["exponent_milli"] == 1000 * r["length"] // r["period"] for r in best)


def test_runs_over_few_different_words():
    rng = random.Random(2)
    for _ in range(60):
        texts = [[rng.randrange(rng.choice((1, 2, 4))) for _ in range(rng.randint(0, 70))] * rng.choice((1, 1, 3)) for _ in range(rng.randint(1, 5))]
        starts = np.cumsum([0, *map(len, texts)])
        want = [(first + start, period, length) for first, text in zip(starts.tolist(), texts) for start, period, length in runs_of(text)]
        start, length, period = find_runs(np.array(sum(texts, []), np.int64), starts)
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == want


def test_common_prefixes():
    rng = np.random.default_rng(1)
    for n, kinds in ((1, 1), (40, 1), (300, 2), (2000, 1), (900, 50)):
        codes = np.append(rng.integers(1, kinds + 1, n), kinds + 1)
        a, b = rng.integers(0, n + 1, (2, 300))
        a, b = a[a != b], b[a != b]
        for x, y, length in zip(a, b, CommonPrefixes(codes)(a, b)):
            top = max(x, y) + length
            assert (codes[x : x + length] == codes[y : y + length]).all() and codes[x + length] != codes[y + length] and top <= n
