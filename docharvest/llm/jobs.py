"""Corpus jobs over a folder of Parquet tables, each ``(spark, tables) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches
from docharvest.llm.decontamination import find_contamination
from docharvest.llm.fill_in_middle import fill_in_middle, restore_text
from docharvest.llm.quality_ranking import KEEP_SCORE, train_quality_model, with_quality
from docharvest.llm.repeated_text import remove_repeats
from docharvest.llm.simhash_links import near_duplicates
from docharvest.llm.source_mixing import mix_sources
from docharvest.llm.periodic_runs import collapse_runs
from docharvest.llm.token_shards import read_token_shards, write_token_shards
from docharvest.llm.tokenizer_fertility import judge_texts
from docharvest.llm.url_rules import judge_urls, prefix_rules
from docharvest.llm.vector_graph import nearest_neighbours
from docharvest.llm.web_archive import read_captures, read_records, write_archives, write_index
from docharvest.session import run_folder

#: Which pages may be used: the longest rule that fits a URL decides.
PAGE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer of the corpus, in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def held_out() -> F.Column:
    """A fifth of the documents, by their id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into token shards and index them from the files."""
    return tokenize(_table(spark, tables, "documents"))


def tokenize(docs: DataFrame) -> DataFrame:
    folder = run_folder(docs.sparkSession, "tokens")
    write_token_shards(docs, tokenizer_file(), folder)
    return read_token_shards(docs.sparkSession, folder)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality by a model of the labels that aren't held out."""
    docs = _table(spark, tables, "documents")
    model = train_quality_model(docs, _table(spark, tables, "labels").where(~held_out()))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = find_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of each document and the near-duplicate group it is in."""
    found = near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Sampling rate of every document for a damped mix of sources, languages and topics."""
    mixed = mix_sources(_table(spark, tables, "documents"))
    return mixed.select("row.doc_id", "source", "lang", "topic", "tokens", "rate", "sampled")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path and verdict of every page's URL by ``PAGE_RULES``."""
    judged = judge_urls(_table(spark, tables, "pages").select("page_id", "url"), prefix_rules(spark, PAGE_RULES))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, index the captures, and read every record back through the index."""
    folder = run_folder(spark, "archive")
    write_index(write_archives(_table(spark, tables, "pages").select("page_id", "url", "html"), folder), folder)
    return read_records(read_captures(spark, folder))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the bytes of strings that occur before."""
    cut = remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of every document by the quality rules."""
    docs = _table(spark, tables, "documents").select("doc_id", "lang", "text")
    judged = judge_texts(docs, os.environ["TOKENIZER_DIR"])
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def fill_in_middle_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text restored from it."""
    docs = in_small_batches(_table(spark, tables, "documents").select("doc_id", "text"))
    made = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    restored = restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of each document's periodic runs, the one with most periods, and the digest of its text without repeats."""
    found = collapse_runs(docs.select("doc_id", "text")).select("row.doc_id", "runs", "collapsed")
    # The first run of all whose number of periods none exceeds; runs come by start and period.
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda best, run: F.when(longer(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
