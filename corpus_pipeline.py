"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, written as a table in between,
and returns the documents that it keeps, or in the end the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedspark.llm import jaccard, packing, quality, secret_scan, toxicity
from feedspark.llm.tables import read_corpus, stored


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of ``docs`` lies in the training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("harmless", toxicity.harmless_documents),
    ("good quality", quality.good_documents),
    ("one of near duplicates", jaccard.distinct_documents),
    ("secrets masked", secret_scan.without_secrets),
    ("packed", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the whole ``documents`` table.

    Columns of any name pass through until the texts are packed.  An empty
    table gives no pieces.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
