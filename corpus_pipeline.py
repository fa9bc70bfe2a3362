"""From raw documents to token ids: drop poor texts, keep one of each group of
near copies, mix the sources to their weights, and encode the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmith.llm.bpe import encode_documents
from lakesmith.llm.mixing import mix_sources, repeat_taken, word_count
from lakesmith.llm.near_copies import drop_near_copies
from lakesmith.llm.quality import fit_quality, quality_score
from lakesmith.llm.shared import stored
from lakesmith.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts (score of at least one half)."""
    model = fit_quality(docs, load(spark, tables_dir, "labels"))
    return docs.where(quality_score("text", model) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    return repeat_taken(mix_sources(docs, word_count("text")))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("mix", mix_to_weights),
    ("encode", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
