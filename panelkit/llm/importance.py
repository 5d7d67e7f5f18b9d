"""Quality selection by importance resampling over hashed word n-grams.

Two generative models count hashed words and word pairs: one of texts known to
be good, one of the whole raw corpus.  The log ratio of the two, summed over a
text, is its importance weight: how much more likely the good model is to have
written it.  Adding Gumbel noise and keeping the k largest draws k documents
without replacement in proportion to their weights.  k is the number of
documents above the weight that best parts labelled good from labelled bad
texts, so the selection follows the corpus and not a fixed quota.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import small_batches
from panelkit.llm.words import hash_words, ngram_hashes
from panelkit.operators.quantiles import order_statistics
from panelkit.sources.workspace import Workspace

#: Labelled documents that are used at most; half fit the good model, half place the cut.
LABELLED_DOCS = 20_000
BUCKETS = 1 << 16
SMOOTHING = 1.0
GOOD_COUNTS = 4


def _buckets(words: np.ndarray) -> np.ndarray:
    pairs = ngram_hashes(words, 2)
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _count_ngrams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts by bucket over the texts marked ``good`` and over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            marked = batch.column(1).to_numpy(zero_copy_only=False)
            for run in hash_words(batch.column(0)):
                for i in range(len(run.bounds) - 1):
                    found = np.bincount(_buckets(run.hashes[run.bounds[i] : run.bounds[i + 1]]), minlength=BUCKETS) if marked[run.first + i] else None
                    if found is not None:
                        good += found
                # Pairs across two texts of a run are left out by counting words and pairs apart.
                inner = np.ones(max(0, len(run.hashes) - 1), bool)
                edges = run.bounds[1:-1]
                inner[edges[(edges > 0) & (edges < len(run.hashes))] - 1] = False
                total += np.bincount((run.hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                total += np.bincount((ngram_hashes(run.hashes, 2)[inner] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        kept = np.flatnonzero(total)
        yield pa.record_batch({"bucket": kept, "good": good[kept], "total": total[kept]})

    counted = docs.select("text", "good").mapInArrow(count, "bucket bigint, good bigint, total bigint")
    with small_batches(docs.sparkSession):
        table = counted.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("total").alias("total")).toArrow()
    good, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    at = table["bucket"].to_numpy()
    good[at], total[at] = table["good"].to_numpy(), table["total"].to_numpy()
    return good, total


def _log_ratio(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    if not good.sum():
        return np.zeros(BUCKETS)
    share = lambda counts: np.log((counts + SMOOTHING) / (counts.sum() + SMOOTHING * BUCKETS))
    return share(good) - share(total)


def importance_weights(docs: DataFrame) -> DataFrame:
    """(doc_id, log_weight) of every row of ``docs``, which marks known good texts in a boolean ``good``."""
    ratio = _log_ratio(*_count_ngrams(docs))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for run in hash_words(batch.column(1)):
                for i in range(len(run.bounds) - 1):
                    weights[run.first + i] = ratio[_buckets(run.hashes[run.bounds[i] : run.bounds[i + 1]])].sum()
            yield pa.record_batch({"doc_id": batch.column(0), "log_weight": weights})

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id bigint, log_weight double")


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that best parts good from bad texts; without either kind, no text is dropped.

    A share of good texts lost counts GOOD_COUNTS times as much as the same share of bad texts kept.
    """
    if not len(good) or not len(bad):
        return -np.inf
    cuts = np.unique(np.concatenate([good, bad]))
    kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    dropped = np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmax(GOOD_COUNTS * kept + dropped)])


def resample_by_importance(docs: DataFrame, labels: DataFrame, *, seed: int = 0, workspace: Workspace | None = None) -> DataFrame:
    """The documents that importance resampling keeps: (doc_id, log_weight, draw).

    ``docs`` has an integer ``doc_id`` and a ``text``; ``labels`` has doc_id,
    quality and toxic, each 0 or 1.  Good texts are those of quality 1 that
    aren't toxic.  A null, empty or blank text has weight 0.  Without labels of
    both kinds every document is kept.  Documents with equal draws are kept or
    dropped together, so repeated rows stay together.
    """
    workspace = workspace or Workspace(docs.sparkSession)
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    sample = known.withColumn("fits", F.pmod(order, F.lit(2)) == 0).orderBy(order).limit(LABELLED_DOCS)
    sample = workspace.save(sample.select("doc_id", "fits", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"), (F.col("quality") == 0).alias("bad")), "labelled")

    fitting = F.broadcast(sample.where("fits AND good").select("doc_id", "good"))  # LABELLED_DOCS rows at most
    marked = docs.select("doc_id", "text").join(fitting, "doc_id", "left").withColumn("good", F.coalesce("good", F.lit(False)))
    weights = importance_weights(marked)
    with small_batches(docs.sparkSession):
        weights = workspace.save(weights, "importance-weights")

    held_out = weights.join(F.broadcast(sample.where("NOT fits AND (good OR bad)")), "doc_id").select("log_weight", "good").toArrow()
    weight, good = held_out["log_weight"].to_numpy(), held_out["good"].to_numpy().astype(bool)
    cut = best_cut(weight[good], weight[~good])

    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "doc_id"), 11).cast("double") + 0.5) / F.lit(2.0**53)
    drawn = weights.withColumn("draw", F.col("log_weight") - F.log(-F.log(unit)))
    stats = drawn.agg(F.count("*").alias("n"), F.count_if(F.col("log_weight") >= cut).alias("k"), F.min("draw").alias("low"), F.max("draw").alias("high")).first()
    if stats.k == stats.n:
        return drawn
    least = stats.n - stats.k
    found = order_statistics(drawn, "draw", [least], n=stats.n, vmin=stats.low, vmax=stats.high)
    return drawn.where(F.col("draw") >= found[least])
