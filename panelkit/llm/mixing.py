"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words.  A document is taken a whole number
of times, and its fractional rest is an inclusion probability.  The cube method
turns these into yes or no while two totals of the source stay as they are, the
number of documents and the number of words: probabilities move along
directions that change neither, until each is 0 or 1.  Blocks of documents are
settled in parallel and leave at most two open ones each, which are gathered
and settled in turn.  The last two are rounded, and a few choices are turned
around so that the words taken come as close to the target as they can.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.choices import small_enough
from panelkit.sources.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source that a task settles together.
BLOCK_DOCS = 20_000

_OPEN = "doc_id bigint, source string, size bigint, whole int, rest double"


def source_targets(
    sizes: Mapping[str | None, int], *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    The weights go to the sources in code point order, repeating, null last.  No
    source gives more than ``most`` times its size; what it can't give is dealt
    to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left = {}, share * sum(sizes.values())
    while weight:
        unit = left / sum(weight.values())
        full = [s for s in weight if weight[s] * unit > most * sizes[s]]
        for s in full or list(weight):
            targets[s] = most * sizes[s] if full else weight[s] * unit
            del weight[s]
            left -= targets[s]
    return targets


def settle(sizes: np.ndarray, rests: np.ndarray, seed: int, *, last: bool) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and the expected size.

    At most two stay in between; with ``last`` none does.
    """
    size, rest = sizes.tolist(), rests.tolist()
    draws = iter(np.random.default_rng(seed).random(len(size)).tolist())
    held: list[int] = []
    for i in range(len(size)):
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = (size[k] for k in held)
        step = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        # The longest moves either way; choosing between them in inverse proportion keeps expectations.
        up = min((1 - rest[k]) / u if u > 0 else -rest[k] / u for k, u in zip(held, step) if u)
        down = min(rest[k] / u if u > 0 else (rest[k] - 1) / u for k, u in zip(held, step) if u)
        move = up if next(draws) * (up + down) < down else -down
        for k, u in zip(held, step):
            rest[k] = min(1.0, max(0.0, rest[k] + move * u))
            if rest[k] < 1e-9 or rest[k] > 1 - 1e-9:
                rest[k] = float(round(rest[k]))
        held = [k for k in held if 0 < rest[k] < 1]
    rest = np.array(rest)
    if last:
        rest = np.round(rest)
        while True:
            # Turning a choice around adds or removes its size; take the one that closes most of the gap.
            gap = float(sizes @ (rests - rest))
            fits = rest == (0 if gap > 0 else 1)
            after = np.where(fits, np.abs(abs(gap) - sizes), np.inf)
            if after.min() >= abs(gap):
                break
            rest[np.argmin(after)] = 1 if gap > 0 else 0
    return rest


def mix_sources(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    workspace: Workspace | None = None,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns
    one row per document: doc_id, size (its words; a null text has none),
    source_size, target (of its source), taken (copies times size), source and
    copies.  Documents without words are taken 0 times.  Rows that repeat a doc_id
    or have none are documents like any others.  The same rows give the same mix
    again.  A row for each source passes through the driver, so sources must be
    few, as names of web sites would not be.
    """
    spark = docs.sparkSession
    workspace = workspace or Workspace(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = workspace.save(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    totals = {r.source: (r.size, r.n) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()}, weights=weights, share=share, most=most)
    rows = [(s, size, targets[s], targets[s] / size if size else 0.0) for s, (size, _) in totals.items()]
    # One row a source, made here, so it is small enough to go to every task.
    plan = F.broadcast(spark.createDataFrame(rows, "name string, source_size bigint, target double, rate double"))

    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
    whole = F.when(F.col("size") > 0, F.floor("rate")).otherwise(0).cast("int")
    rest = F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0)
    columns = [c.split()[0] for c in _OPEN.split(", ")]
    rows = planned.withColumns({"whole": whole, "rest": rest}).select(columns)
    settled, opened = rows.where("rest = 0"), rows.where("rest > 0")
    blocks = {s: max(1, math.ceil(n / BLOCK_DOCS)) for s, (_, n) in totals.items()}
    for turn in range(64):
        done = workspace.save(_settle_blocks(opened, blocks, turn), f"settled-{turn}")
        settled, opened = settled.unionByName(done.where("rest IN (0, 1)")), done.where("rest NOT IN (0, 1)")
        if max(blocks.values(), default=1) == 1:
            break
        blocks = {s: math.ceil(2 * n / BLOCK_DOCS) for s, n in blocks.items()}
    copies = (F.col("whole") + F.col("rest")).cast("int")
    return (
        settled.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
    )


def _settle_blocks(opened: DataFrame, blocks: dict[str | None, int], turn: int) -> DataFrame:
    counts = F.broadcast(opened.sparkSession.createDataFrame(list(blocks.items()), "name string, blocks int"))

    def fly(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
        source, number, n_blocks = (block[c][0].as_py() for c in ("source", "block", "blocks"))
        seed = zlib.crc32(f"{turn} {number} {source}".encode())
        rest = settle(block["size"].to_numpy(), block["rest"].to_numpy(), seed, last=n_blocks == 1)
        return block.select(["doc_id", "source", "size", "whole"]).append_column("rest", pa.array(rest))

    dealt = opened.join(counts, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(turn)), "blocks"))
    return dealt.groupBy("source", "block").applyInArrow(fly, _OPEN)


def take_mix(docs: DataFrame, mix: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` (from :func:`mix_sources`) takes them; rows of one ``key`` are taken alike.

    ``mix`` must be a saved table, as it is read twice.
    """
    copies = mix.where("copies > 0").groupBy(F.col(key).alias("_taken")).agg(F.max("copies").alias("_copies"))
    chosen = docs.join(small_enough(copies), F.col(key).eqNullSafe(F.col("_taken")))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
