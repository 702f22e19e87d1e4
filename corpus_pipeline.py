"""From raw documents to encoded training text, in five stages.

Every stage is written as Parquet in the shared folder and read back, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellarbook.llm.line_dedup import cleaned_documents
from cellarbook.llm.mixing import mixed_documents, with_written_order
from cellarbook.llm.near_duplicates import without_near_duplicates
from cellarbook.llm.pieces import encode_pieces
from cellarbook.llm.storage import stored
from cellarbook.llm.toxicity import without_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with toxic language, learnt from the ``labels`` table."""
    return without_toxic_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that spread over many sources out of the texts."""
    return cleaned_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, leave out and order documents so that sources meet their target weights."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text and its ``mix_position`` in the training order.

    Repeats of a document are split differently. ``TOKENIZER_DIR`` names the folder of
    the piece model.
    """
    docs = with_written_order(docs, "mix_position")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, vary_by=("doc_id", "mix_position"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``.

    Training reads the result in order of ``mix_position``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
