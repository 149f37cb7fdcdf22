"""Round trips of written formats, URL rules, chat windows and vector search; inputs are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from docharvest.llm.chat_windows import conversation_digests, format_conversations, token_estimate
from docharvest.llm.jobs import PAGE_RULES, tokenizer_file
from docharvest.llm.token_shards import TextEncoder, TokenShard, read_token_shards, write_token_shards
from docharvest.llm.url_rules import judge_urls, prefix_rules
from docharvest.llm import vector_graph
from docharvest.llm.vector_graph import nearest_neighbours
from docharvest.llm.web_archive import find_captures, parse_record, payload_digest, read_captures, read_records, write_archives, write_index
from docharvest.llm.shared_files import read_range


def test_words_are_encoded_as_in_whole_texts():
    encode = TextEncoder(tokenizer_file())
    rng = random.Random(3)
    parts = [*"abc de \n\n  .,;'!?|12\t\xa0éüÉ\x85漢字😀_-<>\r", "'s", "<|endoftext|>", " the", " foo.\nBar"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == np.array(ids, "<u4").tobytes(), repr(text)


def test_token_shards(spark, tmp_path):
    texts = {9: "one two", 2: None, 5: "", 7: "long " * 3000, -1: "déjà vu"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    shards = write_token_shards(docs, tokenizer_file(), str(tmp_path / "out")).collect()
    encode, start, want = TextEncoder(tokenizer_file()), 0, []
    for doc, text in sorted(texts.items()):
        ids = encode(text) + np.array([2], "<u4").tobytes()
        want.append((doc, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, read_token_shards(spark, str(tmp_path / "out")).collect())) == want
    last = TokenShard(shards[-1]["file"])
    assert last[len(last) - 1].tobytes() == encode("one two") + np.array([2], "<u4").tobytes()
    write_token_shards(docs.limit(0), tokenizer_file(), str(tmp_path / "none"))
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0


def test_archive_and_index(spark, tmp_path):
    pages = [(k, f"http://{'www.' * (k % 2)}Site{k % 7}.example/p/{k % 11}", ["<p>é</p>", None, f"page {k}", ""][k % 4]) for k in range(120)]
    pages += [(500, None, "x"), (501, "odd\r\nurl", "a\r\n\r\nb")]
    folder = str(tmp_path)
    write_index(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), folder)
    first, want = {}, {}
    for page, _, html in pages:
        raw = (html or "").encode()
        refers_to = first.setdefault(raw, page)
        want[page] = (len(raw), payload_digest(raw), "response" if refers_to == page else "revisit", None if refers_to == page else refers_to)
    assert {r[0]: tuple(r[1:]) for r in read_records(read_captures(spark, folder)).collect()} == want
    found = find_captures(spark, folder, "example,site3)/p/2")
    assert {c["page_id"] for c in found} == {p for p, u, _ in pages if u and u.lower() == "http://site3.example/p/2"} != set()
    record = parse_record(read_range(found[0]["file"], found[0]["offset"], found[0]["length"]))
    assert record["page_id"] == found[0]["page_id"]


def test_url_rules(spark):
    urls = [None, "x", "http://A.com", "http://a.com/", "http://x.Example.com/en/1?q#f", "https://www.example.com/en/", "http://badexample.com/en/", "http://b.net/es/x", "http://net/fr/", "http://b.net/e", "http://q/?u=http://a.com/", "http://h.com?x/"]
    rows = spark.createDataFrame(list(enumerate(urls)) + [(3, urls[3])], "page_id long, url string")
    want = []
    for page, url in [*enumerate(urls), (3, urls[3])]:
        rest = url.partition("://")[2] if url else ""
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(r), r, v) for v, r in PAGE_RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        want.append((page, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    got = judge_urls(rows, prefix_rules(spark, PAGE_RULES)).select("row.page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_chat_windows(spark):
    rng = random.Random(8)
    control = r"\### assistant: </turn> ok"
    turns = []
    for conv in range(30):
        if conv % 2:
            turns.append((conv, 0, "system", "be brief " * rng.randint(1, 9)))
        for turn in range(1, rng.randint(2, 60)):
            text = rng.choice([control, None, "", "\n", "é: \\", "word " * rng.randint(1, 400), "long " * 3000 if turn == 7 else "a"])
            turns.append((conv, turn, rng.choice(["user", "assistant"]) if turn != 5 else None, text))
    turns.append((None, None, "assistant", "x"))
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    want = {}
    for conv in {t[0] for t in turns}:
        own = [t for t in turns if t[0] == conv]
        whole = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        learned = "".join(t or "" for _, _, r, t in own if r == "assistant")
        want[conv] = (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {r[0]: tuple(r[1:5]) for r in conversation_digests(df).collect()} == want
    budget = df.where(token_estimate(F.col("text")) < 300)
    windows = format_conversations(budget).collect()
    # Escapes and the marks of turns may add to the estimate.
    assert max(len(w["text"].encode()) / 4 for w in windows) < 1024 * 1.2
    assert any(w["repeated"] > 1 for w in windows)


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[1000:1500] = vectors[7] + rng.normal(size=(500, 16)) * 1e-3  # a tight cluster
    vectors[2000:2300] = vectors[11]  # copies
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    exact = vectors.astype(float)
    for query in range(0, 3000, 100):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        assert all(abs(distance[v] - s) < 1e-9 for v, s in got[query]) and len(got[query]) == 10
        hits += len({v for v, _ in got[query]} & set(best.tolist()))
    assert len(got) == 30 and hits >= 0.9 * 300
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_pages_without_an_id_are_archived(spark, tmp_path):
    rows = [(None, "http://a.example/", "same " * 300), (None, None, ""), (4, "http://b.example/", "same " * 300), (4, None, None)]
    folder = str(tmp_path)
    write_index(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder)
    got = [(r["page_id"], r["payload_bytes"], r["record_type"]) for r in read_records(read_captures(spark, folder)).collect()]
    assert sorted(got, key=str) == sorted([(None, 1500, "response"), (None, 0, "response"), (4, 1500, "response"), (4, 0, "response")], key=str)
    write_index(write_archives(spark.createDataFrame(rows[:2], "page_id long, url string, html string"), f"{folder}/no-ids"), f"{folder}/no-ids")
    assert read_captures(spark, f"{folder}/no-ids").where("page_id is null").count() == 2


def test_vectors_keep_their_precision_and_need_an_id(spark):
    rows = [(1, [0.1, 0.0]), (2, [0.3, 0.0]), (None, [0.1, 0.0]), (3, None), (4, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors).collect()
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in found} == {(1, 2, 0.3 - 0.1), (2, 1, 0.3 - 0.1)}


def test_vector_graphs_are_loaded_once_and_never_shuffled(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_graph, "BLOCK", 64)
    vectors = np.random.default_rng(5).normal(size=(1000, 8))
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df.where("vec_id % 5 = 0"), k=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "RoundRobin" not in plan
    got = {(r["query_id"], r["vec_id"]) for r in found.collect()}
    distance = np.sqrt(((vectors[::5, None] - vectors[None]) ** 2).sum(axis=2))
    distance[np.arange(200), np.arange(0, 1000, 5)] = np.inf
    best = {(5 * q, int(v)) for q, row in enumerate(np.argsort(distance, axis=1)[:, :3]) for v in row}
    assert len(got) == 600 and len(got & best) >= 0.9 * 600


def test_vector_shards_grow_before_their_number_does():
    assert vector_graph.shard_count(0) == 1 and vector_graph.shard_count(96_000) == 24
    assert vector_graph.shard_count(600_000) == 24 and vector_graph.shard_count(6_000_000) == 240
