"""Household category spend and the index, kept current over a purchase stream.

Purchase lines arrive as files; the rated catalogue and the trips are static
tables.  The streaming query

1. reads new purchase files (``readStream``, optionally rate limited with
   ``max_files_per_trigger``),
2. joins each micro-batch to the catalogue and the trips, as the batch job joins
   all lines (a side is broadcast only when its measured size allows, and the
   best-selling UPCs of a batch are split over several tasks),
3. sums the batch's lines per household and product class: spend, count of
   known prices, line count, rating sum,
4. writes these sums to ``<output>/batch_id=<id>``, overwriting that folder if
   the batch is replayed.

The checkpoint folder records which files were consumed and the last committed
batch, so a stop and restart neither loses nor double-counts lines: an
unfinished batch is replayed with the same id and rewrites its own folder.
Every kept quantity is a sum, so the batches add up to the same result in any
order and grouping of the lines, and no state is held between them.

The current table is the sum over the batch folders.  Every ``SNAPSHOT_EVERY``
batches the sums so far are written together to ``<output>/_snapshots``, and
readers open only the latest snapshot and the batches after it.
:func:`current_category_expenses` finalises it with the same strict rules as
the batch job (a missing price makes the spend missing), and
:func:`current_index` derives the index from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.operators.joins import lookup_join
from panelkit.operators.spending import conspicuous_index, line_sums, with_household_total
from panelkit.plans.households import EXPENSES_COLUMNS
from panelkit.plans.lines import CLASS_COLUMNS, PURCHASE_COLUMNS, classed_lines, number_values
from panelkit.sources.schemas import PURCHASES
from panelkit.sources.workspace import Workspace

GROUP_KEYS = ["household_code", "product_group_descr"]
SUMS = ["spend_sum", "spend_known", "n_lines", "rating_sum"]
BATCH_COLUMN = "batch_id"
SNAPSHOT_EVERY = 50
UPDATE_SCHEMA = (
    "household_code bigint, product_group_descr string, spend_sum double, spend_known bigint, n_lines bigint, "
    "rating_sum double, batch_id bigint"
)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as a glob.

    The file source lists a folder for new files; a single file is turned
    into a glob that matches exactly that file.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, "{" + name + "}")
    return path


def read_purchase_stream(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Purchase lines as a stream of parquet files, bound to the declared schema."""
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path)).select(*PURCHASE_COLUMNS)


def start_category_stream(
    spark: SparkSession,
    purchases_path: str,
    catalogue: DataFrame,
    trips: DataFrame,
    *,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_broadcast_bytes: int | None = None,
    part_rows: int = 1_000_000,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the streaming aggregation; pass the same folders to resume after a stop."""
    state = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(checkpoint_dir, "state"))
    if state.getFileSystem(spark._jsc.hadoopConfiguration()).exists(state):
        raise ValueError(f"{checkpoint_dir} belongs to a stream that kept running totals; start anew in other folders")
    stream = read_purchase_stream(spark, purchases_path, max_files_per_trigger=max_files_per_trigger)
    upcs, classes = number_values(catalogue.select("upc", *CLASS_COLUMNS), CLASS_COLUMNS, "class_id", Workspace(spark))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = classed_lines(batch, upcs, trips, max_broadcast_bytes=max_broadcast_bytes, part_rows=part_rows)
        sums = lookup_join(line_sums(lines, "household_code", "class_id"), classes, "class_id")
        sums = sums.withColumn("rating_sum", F.col("rating_avg") * F.col("n_lines")).select(*GROUP_KEYS, *SUMS)
        sums.write.mode("overwrite").parquet(os.path.join(output_dir, f"{BATCH_COLUMN}={batch_id}"))
        if (batch_id + 1) % snapshot_every == 0:
            # From the snapshot before this batch, so that a replayed batch never reads what it overwrites.
            so_far = current_sums(spark, output_dir, before=batch_id)
            so_far.write.mode("overwrite").parquet(_snapshot_path(output_dir, batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshot_path(output_dir: str, batch_id: int | str) -> str:
    return os.path.join(output_dir, "_snapshots", f"upto={batch_id}")


def latest_snapshot(spark: SparkSession, output_dir: str, *, before: int | None = None) -> int | None:
    """The last batch that a completely written snapshot covers (of those below ``before``), if any."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(_snapshot_path(output_dir, "*"), "_SUCCESS"))
    files = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished) or []
    covered = [int(f.getPath().getParent().getName().removeprefix("upto=")) for f in files]
    return max((b for b in covered if before is None or b < before), default=None)


def current_sums(spark: SparkSession, output_dir: str, *, before: int | None = None) -> DataFrame:
    """The sums of every (household, group) over all batches.

    They are taken from the latest snapshot (of those below batch ``before``, if
    given) and the batches after it.  A household has a few rows a batch at most,
    so each is gathered in one task, and its total needs no further shuffle.
    """
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(output_dir)
    covered = latest_snapshot(spark, output_dir, before=before)
    if covered is not None:
        updates = updates.where(F.col(BATCH_COLUMN) > covered)
    updates = updates.drop(BATCH_COLUMN)
    if covered is not None:
        updates = updates.unionByName(spark.read.parquet(_snapshot_path(output_dir, covered)))
    return updates.repartition("household_code").groupBy(*GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def current_category_expenses(spark: SparkSession, output_dir: str) -> DataFrame:
    """The category expenses table from the stream's sums so far."""
    sums = current_sums(spark, output_dir)
    spend = F.when(F.col("spend_known") == F.col("n_lines"), F.coalesce(F.col("spend_sum"), F.lit(0.0)))
    category = sums.select(
        *GROUP_KEYS,
        spend.alias("category_spend"),
        (F.col("rating_sum") / F.col("n_lines")).alias("rating_avg"),
    )
    return with_household_total(category).select(*EXPENSES_COLUMNS)


def current_index(spark: SparkSession, output_dir: str) -> DataFrame:
    """The household index from the stream's sums so far."""
    return conspicuous_index(current_category_expenses(spark, output_dir))
