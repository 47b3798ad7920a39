"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is written as
Parquet and read back as the next stage's docs, so a stage can be run again on its own. All
but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.llm.exact_dedup import new_index, unique_documents
from churnlens.llm.language_id import UNDETERMINED, learn_languages, predict_languages
from churnlens.llm.packing import packed_pieces, read_tokenizer
from churnlens.llm.shingle_join import similar_documents
from churnlens.llm.source_mix import mixed_documents
from churnlens.sources.tables import read_table
from churnlens.workspace import broadcast_if_small


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in some language; those without text or letters go."""
    models = learn_languages(docs)
    if not models:
        # Nothing to tell languages by: whatever has a letter is in some language.
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = predict_languages(docs, models)
    return judged.filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return unique_documents(docs, new_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    dropped = written(similar_documents(docs).filter("component_id != doc_id").select("doc_id").distinct(), "near_copies")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents taken, and repeated, so that sources meet their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return packed_pieces(docs, read_tokenizer())


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
