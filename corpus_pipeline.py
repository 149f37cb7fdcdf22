"""Raw documents to training tokens: filter, de-duplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before it kept and writes its own
as a table in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm import jobs
from docharvest.llm.decontamination import find_contamination
from docharvest.llm.quality_ranking import KEEP_SCORE, train_quality_model, with_quality
from docharvest.llm.simhash_links import near_duplicates
from docharvest.llm.source_mixing import mix_sources
from docharvest.session import run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose quality score reaches the cut."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~jobs.held_out())
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), train_quality_model(docs, labels))
    return scored.where(F.col("score") >= KEEP_SCORE).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, and of its texts the one with the smallest hash."""
    rows = near_duplicates(docs).groupBy("doc_id", "text_hash").agg(F.first("is_first").alias("is_first"), F.count("*").alias("n"))
    listed = _stored(rows.where("not is_first or n > 1"), "near-duplicates")
    repeated = _stored(listed.where("is_first"), "repeated-rows")
    # Of rows that repeat both id and text, the one whose other columns come first stays.
    others = F.to_json(F.struct(*[F.col(c) for c in docs.columns if c != "text"]))
    one_each = (
        _matching(docs, repeated, "inner")
        .groupBy("doc_id", F.xxhash64("text").alias("text_hash"))
        .agg(F.min_by(F.struct(*docs.columns), others).alias("row"))
        .select("row.*")
    )
    return _matching(docs, listed, "left_anti").union(one_each)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which benchmark passages aren't a notable part."""
    found = find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    contaminated = found.where("contaminated").select("doc_id", "text_hash").distinct()
    return _matching(docs, _stored(contaminated, "contaminated"), "left_anti")


def sample_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn for a damped mix of sources, languages and topics."""
    return mix_sources(docs).where("sampled").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token shards of the remaining documents, and their index."""
    return jobs.tokenize(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", sample_mix),
    ("token output", encode_tokens),
]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table, whose size Spark knows when it chooses a join."""
    folder = f"{run_folder(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``rows (doc_id, text_hash)``; ids may be null or shared by several texts."""
    whole = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return whole.join(rows.select("doc_id", "text_hash"), same, how).select("row.*")


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over ``documents`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
