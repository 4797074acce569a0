"""From raw documents to a training mix, in stages that are each written before the next one starts.

Low-quality texts go first, as that is cheap and leaves less to compare.  Of near
copies one stays, texts that hold benchmark items go, and what is left is mixed
by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpanel.llm.filters import drop_contaminated, drop_low_quality, drop_near_duplicates
from plantpanel.llm.mixing import mix_documents
from plantpanel.session import cut_lineage
from plantpanel.sources.tables import RawTables


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the quality labels accepts."""
    return drop_low_quality(docs, RawTables(spark, sf_dir).table("labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, RawTables(spark, sf_dir).table("benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents by shard, shuffled, as often as their source's weight asks."""
    return mix_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_test_items),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's output is written and read again."""
    docs = RawTables(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
