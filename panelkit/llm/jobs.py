"""The training-data operators as jobs over a folder of corpus tables.

Every job takes (spark, data_dir), reads whole tables and returns its full
result.  Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.cross_parse import identify_languages
from panelkit.llm.importance import resample_by_importance
from panelkit.llm.mixing import mix_sources
from panelkit.llm.multi_index import near_duplicates
from panelkit.llm.ngram_join import ngram_join
from panelkit.llm.packing import pack_documents
from panelkit.llm.perspectives import rotate_perspectives
from panelkit.llm.repeated_text import remove_repeated_text
from panelkit.llm.token_planes import token_planes
from panelkit.llm.vector_search import top_inner_products
from panelkit.llm.warc import archive_pages


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that importance resampling keeps, with their weights."""
    return resample_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all documents' token ids as compressed planes; where each document lies, read from the files."""
    return token_planes(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best inner products of every 50th embedding among all others."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all pages as web archives; the records read back."""
    return archive_pages(read_table(spark, data_dir, "pages"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, rendered from the perspective of each participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word n-grams."""
    return ngram_join(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all sources takes of each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere as well."""
    return remove_repeated_text(read_table(spark, data_dir, "documents"))
