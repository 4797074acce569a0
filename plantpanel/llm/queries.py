"""The operators with production parameters, each over the whole table it is meant for.

Every function takes the session and the folder of the tables
(``<folder>/<name>.parquet``) and returns one row per document, page or query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpanel.llm.decontaminate import find_contaminated
from plantpanel.llm.license_scan import scan_licenses
from plantpanel.llm.line_index import add_documents, drop_repeated_lines, empty_index
from plantpanel.llm.lm_score import score_texts
from plantpanel.llm.main_text import extract_main_text
from plantpanel.llm.mixing import plan_mix
from plantpanel.llm.near_duplicates import near_duplicates
from plantpanel.llm.nearest import nearest_vectors
from plantpanel.llm.phrases import find_phrases
from plantpanel.llm.quality import score_quality
from plantpanel.llm.url_filter import filter_urls
from plantpanel.llm.warc import archive_folder, read_archives, write_archives
from plantpanel.sources.tables import RawTables

#: From this score on a document counts as good.
GOOD_QUALITY = 0.3

#: Host and path rules of the URL filter, by action.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources at weights 5, 2, 1 takes of each document."""
    return plan_mix(RawTables(spark, folder).table("documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The winning rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return filter_urls(RawTables(spark, folder).table("pages"), rules)


def fold(doc_id: Column) -> Column:
    """A stable fold number from 0 to 4; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by the byte model and by word frequency, learned without fold 1."""
    documents = RawTables(spark, folder).table("documents")
    scored = score_texts(documents, fold(F.col("doc_id")) != 1)
    return scored.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(RawTables(spark, folder).table("documents"), shingle=3, percent=85)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(RawTables(spark, folder).table("pages"))


def find_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the item."""
    tables = RawTables(spark, folder)
    return find_contaminated(tables.table("documents"), tables.table("benchmark"))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels outside fold 0."""
    tables = RawTables(spark, folder)
    labels = tables.table("labels").filter(fold(F.col("doc_id")) != 0)
    score = F.col("score")
    return score_quality(tables.table("documents"), labels).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (score >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = scan_licenses(RawTables(spark, folder).table("documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from newly written web archives."""
    archives = write_archives(RawTables(spark, folder).table("pages"), archive_folder(spark))
    return read_archives(archives, payloads=False)


def find_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = RawTables(spark, folder).table("embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many an earlier document holds too, and a digest of the rest."""
    documents = RawTables(spark, folder).table("documents")
    index = add_documents(empty_index(documents), documents)
    kept = drop_repeated_lines(documents, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return find_phrases(RawTables(spark, folder).table("documents"))
