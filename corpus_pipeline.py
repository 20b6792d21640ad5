"""Turn a folder of raw documents into encoded training text.

Each stage takes (spark, docs, folder) and works on all documents that the one
before it kept.  The folder also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.arrays import text_version
from gradeworks.llm.line_repeats import remove_repeated_lines
from gradeworks.llm.phrase_index import contamination
from gradeworks.llm.pieces import default_model, encode_documents, load_vocabulary
from gradeworks.llm.quality import fit_quality, score_quality
from gradeworks.llm.set_join import keep_one_of_each
from gradeworks.session import materialize


def _apart(docs: DataFrame) -> DataFrame:
    """Keep all columns but the text in a struct, where no name clashes with those that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("own"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    good = score_quality(_apart(docs), weights).where("predicted = 1")
    return good.select("own.*", "text").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove repeated blocks of lines, and documents of which nothing else is left."""
    cleaned = remove_repeated_lines(_apart(docs)).where("n_removed = 0 or n_removed < n_lines")
    return cleaned.select("own.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit"), "version").distinct()
    same = docs["doc_id"].eqNullSafe(hit["hit"]) & (text_version(docs["text"]) == hit["version"])
    return docs.join(hit, same, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as vocabulary pieces."""
    return encode_documents(docs, load_vocabulary(default_model()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
