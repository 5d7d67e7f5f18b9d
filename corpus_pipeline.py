"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns they came with; the last one returns the packed sequences.  Stages are
saved in between, so a lost executor costs the current stage only.  A stage numbers
the rows of the saved table it gets and goes by these numbers, so a doc_id may be
missing or repeat.
An empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import small_batches
from panelkit.llm.choices import small_enough
from panelkit.llm.cross_parse import identify_languages
from panelkit.llm.importance import resample_by_importance
from panelkit.llm.mixing import mix_sources, take_mix
from panelkit.llm.ngram_join import ngram_join
from panelkit.llm.packing import pack_documents
from panelkit.sources.workspace import Workspace

#: A text is in no known language if its phrases are shorter than this part of the usual length.
FAR_BELOW = 0.4


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and its name.

    A saved table gives its rows the same numbers each time it is read, also when
    a lost task runs again, so the texts need no second copy.
    """
    name = "row"
    while name in [c.lower() for c in docs.columns]:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def _by_number(rows: DataFrame, number: str) -> DataFrame:
    """``rows`` with their number in place of the doc_id, for operators that go by doc_id."""
    return rows.withColumn("doc_id", F.col(number))


def _choose(rows: DataFrame, number: str, found: DataFrame, workspace: Workspace, how: str) -> DataFrame:
    """Keep or drop the rows whose numbers are the doc_id of ``found``."""
    chosen = workspace.save(found.select(F.col("doc_id").alias(number)), "chosen-rows")
    return rows.join(small_enough(chosen), number, how).drop(number)


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what importance resampling draws."""
    workspace = Workspace(spark)
    rows, number = _numbered(docs)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic")
    labels = _by_number(labels.join(rows.select("doc_id", number), "doc_id"), number)
    drawn = resample_by_importance(_by_number(rows, number), labels, workspace=workspace)
    return _choose(rows, number, drawn, workspace, "left_semi").select(docs.columns)


def select_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, and those in no language that the labelled documents teach.

    Of the latter, the learned languages know only phrases far shorter than of
    nearly all labelled texts that weren't learned from, and more than two of
    them.  How long phrases are hardly depends on the length of a text.  Without
    such labelled texts, only texts without a letter go.
    """
    workspace = Workspace(spark)
    rows, number = _numbered(docs)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    facts = rows.select(F.col(number).alias("doc_id"), F.length("text").alias("size"), lettered.alias("lettered"), F.col("lang").isNotNull().alias("labelled"))
    found = identify_languages(_by_number(rows, number)).join(facts, "doc_id")
    with small_batches(spark):
        found = workspace.save(found, "languages")
    known = found.where("held_out AND labelled AND lettered")
    usual = known.agg(F.percentile_approx("phrase_chars", 0.1)).first()[0] or 0.0
    strange = (F.col("phrase_chars") < FAR_BELOW * usual) & (F.col("size") > 2 * F.col("phrase_chars"))
    return _choose(rows, number, found.where(~F.col("lettered") | strange), workspace, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies."""
    workspace = Workspace(spark)
    rows, number = _numbered(docs)
    others = ngram_join(_by_number(rows, number), workspace=workspace).where("doc_id != component_id")
    return _choose(rows, number, others, workspace, "left_anti").select(docs.columns)


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its target, some documents not at all and some twice."""
    workspace = Workspace(spark)
    rows, number = _numbered(docs)
    mix = workspace.save(mix_sources(_by_number(rows, number), workspace=workspace), "mix")
    return take_mix(rows, mix.withColumnRenamed("doc_id", number), key=number).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a sequence of 2048 tokens."""
    return pack_documents(docs, workspace=Workspace(spark))


STAGES = [
    ("quality", select_quality),
    ("language", select_languages),
    ("near copies", drop_copies),
    ("mix", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    workspace = Workspace(spark)
    table = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        table = workspace.save(stage(spark, table, data_dir), f"stage-{number}")
    return table
