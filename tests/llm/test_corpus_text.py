"""Text jobs against brute force on small rows; all texts are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, keep_one_of_each_group
from docharvest.llm import simhash_links
from docharvest.llm.decontamination import find_contamination
from docharvest.llm.quality_ranking import fit_quality, text_features, train_quality_model, with_quality
from docharvest.llm.repeated_text import equal_strings, remove_repeats
from docharvest.llm.simhash_links import link_group, near_duplicates
from docharvest.llm.source_mixing import fit_topics, mix_sources, rake

WORDS = [f"{a}{b}" for a in "ba ce di fo gu".split() for b in "l n r s t".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    out = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    shared = prose(rng, 30)
    out += [f"{prose(rng, 20)} {shared} {prose(rng, 20)}" for _ in range(8)]
    out += [out[3], out[3], out[3] + " x", out[5].upper(), None, "", " \n", "é" * 300, "ab" * 200]
    return out


@pytest.fixture
def docs(spark, texts):
    rows = [(k, t, "s", "en", 9.5) for k, t in enumerate(texts)]
    # Columns named like those that the jobs compute.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score double")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates(docs, texts):
    prints = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in range(len(texts))}


def test_large_groups_link_as_small_ones_do(monkeypatch):
    rng = random.Random(5)
    free = np.array([1 << k for k in range(32)], np.uint64)
    prints = np.unique(np.array([rng.getrandbits(8) << 20 | 1 << rng.randrange(16) | rng.getrandbits(3) << 9 for _ in range(400)], np.uint64))
    small = link_group(prints, free)
    monkeypatch.setattr(simhash_links, "COMPARE_UP_TO", 0)
    assert (link_group(prints, free) == small).all()
    assert len(set(small.tolist())) > 1


def test_contamination(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    benchmark = [(1, texts[0]), (2, texts[60]), (10, texts[61]), (3, "bal cen"), (4, None), (5, "!"), (None, texts[7])]
    windows = {}
    for item, text in benchmark:
        words = word.findall(lower(text))
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size and item else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    want = {}
    for doc, text in enumerate(texts):
        words, hit, items = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    items |= found
                    hit |= set(range(k, k + size))
        want[doc] = (len(words), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(words))
    got = find_contamination(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == want
    empty = find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert empty.where("contaminated").count() == 0 and empty.count() == len(texts)


def test_stages_decide_by_row(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    # Rows that repeat an id, or id and text, and rows without an id.
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "w"), (2, a, "x"), (2, b, "x"), (3, c, "x"), (3, d, "x"), (4, c, "x")]
    rows += [(None, d, "x"), (None, e, "x"), (None, e, "x"), (None, "", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert {r for r in kept if r[1]} == {(1, a, "w"), (2, b, "x"), (3, c, "x"), (3, d, "x"), (None, e, "x")}
    assert len(kept) == 6  # and one of the blank texts
    spark.createDataFrame([(1, c), (2, e)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [tuple(r) for r in drop_contaminated(spark, docs, str(tmp_path)).collect()]
    assert sorted(clean, key=str) == sorted([r for r in rows if r[1] not in (c, e)], key=str)


def test_equal_strings():
    rng = random.Random(6)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 60))) for _ in range(50)] + [b"a" * 50] * 2
    text, offset, interval = equal_strings(texts, size=6, shard_bytes=150)
    groups = {}
    for t, o, g in zip(text.tolist(), offset.tolist(), interval.tolist()):
        groups.setdefault(g, set()).add(texts[t][o : o + 6])
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len({t[k : k + 6] for t in texts for k in range(len(t) - 5)})


@pytest.mark.parametrize("spread_above", [5000, 2])
def test_repeated_text(docs, texts, monkeypatch, spread_above):
    monkeypatch.setattr("docharvest.llm.repeated_text.SPREAD_ABOVE", spread_above)
    seen, want = set(), {}
    for doc, text in enumerate(texts):
        raw = (text or "").encode()
        cut = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                cut[k : k + 100] = b"x" * 100
            seen.add(raw[k : k + 100])
        want[doc] = bytes(b for b, c in zip(raw, cut) if not c)
    assert {r["row"]["doc_id"]: bytes(r["kept"]) for r in remove_repeats(docs).collect()} == want


def test_quality_ranks_held_out_prose_above_junk(spark):
    rng = random.Random(7)
    rows = [(k, prose(rng, 60) if k % 3 else " ".join([rng.choice(WORDS)] * 50) + "!!", int(k % 3 > 0)) for k in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 160] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in with_quality(docs, train_quality_model(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 242
    assert all((scores[r[0]] >= 0.3) == bool(r[2]) for r in rows if r[0] >= 160)


def test_quality_is_learned_from_all_labels(spark):
    # One kind of junk only has high hashes: a fit on part of the rows never meets it.
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.xxhash64("id"), "id")).alias("n"))
    text = F.when(F.col("n") > 8000, "7 | 7 | 7 | 7").when(F.col("n") % 4 == 0, "AAAA AAAA AAAA").otherwise("the river runs past the old mill")
    docs = rows.select("doc_id", text.alias("text"))
    labels = rows.select("doc_id", F.when((F.col("n") > 8000) | (F.col("n") % 4 == 0), 0).otherwise(1).alias("quality"))
    model = train_quality_model(docs, labels)
    scores = model.scores(np.array([text_features(x) for x in ("7 | 7 | 7 | 7", "AAAA AAAA AAAA", "the river runs past the old mill")]))
    assert scores[0] < 0.05 and scores[1] < 0.05 and scores[2] > 0.5


def test_quality_without_both_labels():
    features = np.array([text_features("a b c"), text_features("")])
    assert (fit_quality(features, np.ones(2)).scores(features) >= 0.3).all()
    assert (fit_quality(features, np.zeros(2)).scores(features) < 0.3).all()


def test_raked_counts_meet_targets():
    rng = np.random.default_rng(1)
    codes = np.array([[a, b, c] for a in range(3) for b in range(3) for c in range(2)])
    counts = rng.uniform(50, 100, len(codes))
    targets = [np.array([0.3, 0.3, 0.4]), np.array([0.4, 0.3, 0.3]), np.array([0.5, 0.5])]
    kept = rake(counts, codes, targets, keep=0.5)
    assert (kept <= counts).all() and kept.sum() == pytest.approx(counts.sum() / 2)
    for d, target in enumerate(targets):
        assert np.bincount(codes[:, d], kept) / kept.sum() == pytest.approx(target, abs=1e-6)


@pytest.mark.parametrize("in_memory", [200_000, 0])
def test_rare_sources_meet_their_own_targets(spark, monkeypatch, in_memory):
    monkeypatch.setattr("docharvest.llm.source_mixing.RAKE_IN_MEMORY", in_memory)
    words = {"large": 98_900, "rare": 100, **{f"tail{k}": 100 for k in range(10)}}
    rows = [(k, " ".join(["bal"] * (n // 2)), s, lang) for k, (s, n) in enumerate(words.items()) for lang in ("en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")

    def kept(targets, keep):
        return {r["source"]: words[r["source"]] * r["rate"] for r in mix_sources(docs, targets, keep).collect()}

    own = kept({"source": {"rare": 0.0005, "tail3": 0.001}}, 0.5)
    assert own["rare"] == pytest.approx(25) and own["tail3"] == pytest.approx(50) and min(own.values()) > 0
    whole = sum(n**0.7 for n in words.values())
    assert kept(None, 0.1) == pytest.approx({s: 10_000 * n**0.7 / whole for s, n in words.items()})


def test_topics_are_the_means_of_all_documents(spark):
    rng = np.random.default_rng(3)
    kinds = np.repeat(np.eye(3), 200, axis=0) @ rng.integers(0, 3000, (3, 512))
    profiles = (kinds + rng.integers(0, 900, kinds.shape)).astype("<u2")
    table = spark.createDataFrame([(p.tobytes(),) for p in profiles], "profile binary")
    centres = fit_topics(table, topics=3, sample=20)
    nearest = (profiles @ centres.T).argmax(axis=1)
    for k in set(nearest):
        mean = profiles[nearest == k].mean(axis=0)
        assert centres[k] == pytest.approx(mean / np.linalg.norm(mean), abs=1e-6)


def test_texts_without_blanks_have_their_full_weight(spark):
    texts = {"blanks": "word " * 3000, "lines": "word\n" * 3000, "tabs": "word\t" * 3000, "chinese": "\u6f22\u5b57" * 1500, "one word": "ab" * 18_000, "marks": "!" * 3000}
    docs = spark.createDataFrame([(0, t, s, "x") for s, t in texts.items()], "doc_id long, text string, source string, lang string")
    tokens = {r["source"]: r["tokens"] for r in mix_sources(docs).collect()}
    assert all(3000 <= tokens[s] <= 4000 for s in texts), tokens


def test_mix_keeps_all_rows_and_is_repeatable(spark, docs, texts):
    mixed = mix_sources(docs)
    first = {r["row"]["doc_id"]: r["sampled"] for r in mixed.collect()}
    assert len(first) == len(texts) and mixed.select("row.*").columns == docs.columns
    assert {r["row"]["doc_id"]: r["sampled"] for r in mix_sources(docs).collect()} == first


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates(none).count() == remove_repeats(none).count() == mix_sources(none).count() == 0
    assert with_quality(none, train_quality_model(none, labels)).count() == 0


def test_hash_split_is_stable(spark):
    from docharvest.llm.jobs import held_out

    rows = spark.range(50).withColumnRenamed("id", "doc_id")
    assert {r["doc_id"] for r in rows.where(held_out()).collect()} == {k for k in range(50) if zlib.crc32(str(k).encode()) % 5 == 0}
