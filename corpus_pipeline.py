"""From raw documents to packed training sequences, in stages that each read their predecessor's output.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last
return documents, with the columns they came with, whatever these are called. Null texts count as
empty, rows without an id stay unless their text is a copy, ties go to the smaller id, and an
empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read, stored
from strata.llm.exact_dedup import exact_duplicates
from strata.llm.packing import pack_documents
from strata.llm.simhash import near_duplicates
from strata.llm.source_mixing import mix_sources, repeating_weights
from strata.llm.toxicity import held_out, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    toxic = toxicity_scores(docs, read(spark, sf_dir, "labels").where(~held_out())).where("predicted = 1")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return docs.join(exact_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    near = near_duplicates(docs, shingle=3, radius=3).where("doc_id <> component_id")
    return docs.join(near.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Documents without words count nothing and are left out."""
    copies = (mix_sources(docs, repeating_weights(docs, [5, 2, 1]), share=1.5, cap=2)
              .select(F.col("doc_id").alias("id"), F.col("source").alias("of"), "copies").dropDuplicates(["id", "of"]))
    whole = docs.select(F.struct(*docs.columns).alias("doc"))  # so that no column of the documents can clash
    taken = whole.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("id")) & F.col("doc.source").eqNullSafe(F.col("of"))).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, room=4096)


STAGES = [("toxicity", drop_toxic), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's output is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
