"""Mix corpus sources to target weights, with temperature and a token budget.

Source *i* holds a share ``p_i`` of all tokens and gets the weight
``w_i ~ p_i ** alpha``: ``alpha = 1`` keeps the corpus as it is, ``alpha = 0``
gives every source the same weight.  ``alpha`` is found by bisection as the
flattest mix within the limits given: an entropy not above ``target_entropy``
and no source repeated more than ``max_repeats`` times.

The weights are then realised over a budget of tokens.  Each source is read in
epochs, and each epoch is its own seeded permutation of the source's documents,
arranged in blocks.  Whole epochs come first; the last, partial epoch stops at the document where
the source's budget is used up.  That document is found from token totals
of blocks, then inside one block, so neither step orders more than about the
square root of a source's documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty
from breakwatch.sources.sinks import use_shared_checkpoints

# Halvings of the exponent's interval that one Spark job decides.
_HALVINGS_EACH = 6
_JOBS = 4
# Source tables up to this many rows are broadcast; larger ones are joined by shuffling.
BROADCAST_SOURCES = 10_000


def count_words(column: str = "text") -> Column:
    """White-space separated words, the default measure of a document's tokens."""
    return F.regexp_count(text_or_empty(column), F.lit(r"\S+")).cast("long")


def temperature_exponent(
    totals: DataFrame, *, max_repeats: float | None = 4.0, target_entropy: float | None = None
) -> float:
    """The smallest exponent in [0, 1] whose mix keeps within the limits.

    ``totals`` has one row for each source with its ``tokens`` (above 0).  With the smallest
    budget that shows every document, a source is repeated
    ``(largest / tokens) ** (1 - alpha)`` times.  ``target_entropy`` is a
    share (0 to 1) of the entropy of equal weights.  Both fall within limits for
    good as alpha rises, or not at all: then the exponent is 1.  The interval is
    halved several times with each Spark job, which tries all midpoints
    that may come up, so only a fixed number of sums reaches the driver.
    """
    extremes = totals.agg(F.max("tokens"), F.min("tokens"), F.count(F.lit(1))).first()
    largest, smallest, sources = extremes
    if not sources or largest == smallest:
        return 1.0

    def fits(alpha: float, weight: float, weighted_log: float) -> bool:
        entropy = math.log(weight) - weighted_log / weight
        repeats = (largest / smallest) ** (1 - alpha)
        return (max_repeats is None or repeats <= max_repeats) and (
            target_entropy is None or entropy <= target_entropy * math.log(sources)
        )

    low, high = 0.0, 1.0
    steps = 2**_HALVINGS_EACH
    scaled = F.log(F.col("tokens") / F.lit(float(largest)))
    for _ in range(_JOBS):
        tries = [low + (high - low) * k / steps for k in range(steps)]
        sums = totals.agg(
            *[F.sum(F.exp(scaled * a)) for a in tries],
            *[F.sum(F.exp(scaled * a) * scaled * a) for a in tries],
        ).first()
        a, b = -1, steps
        while b - a > 1:
            middle = (a + b) // 2
            if fits(tries[middle], sums[middle], sums[steps + middle]):
                b = middle
            else:
                a = middle
        if b == 0:
            return tries[0]
        high = tries[b] if b < steps else high
        low = tries[b - 1]
    return high


def mix_sources(
    docs: DataFrame,
    *,
    max_repeats: float | None = 4.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    tokens: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """Every placement of a document in the mixed corpus.

    Returns the columns of ``docs`` (``doc_id``, ``text``, ``source`` and any others) with
    ``_weight`` (of its source), ``_epoch`` (from 0) and ``_place``: sorted by
    it, the rows keep the target weights in every stretch of the corpus.  A
    document appears once for each epoch that reaches it.

    ``budget`` is the number of tokens of the mix.  By default it is the
    smallest one that shows every document at least once, so nothing is lost;
    a smaller budget leaves out documents of large sources.  ``tokens`` measures a document
    (default: its words).  Rows without a source form a source of their own.
    Documents without tokens cost nothing and are in every epoch that is begun.  Repeated
    rows are placed together.
    """
    use_shared_checkpoints(docs.sparkSession)
    tokens = count_words() if tokens is None else tokens
    docs = docs.drop("_weight", "_epoch", "_place")
    measured = docs.select(F.struct("*").alias("_document"), "source", tokens.alias("_tokens"), F.xxhash64("doc_id", "text").alias("_draw"))
    # The few columns that decide; texts are read again when the decision is made.
    light = measured.select(F.struct("source").alias("_source"), "_tokens", "_draw").checkpoint()
    totals = light.groupBy("_source").agg(F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).checkpoint()
    filled = totals.where("tokens > 0")
    alpha = temperature_exponent(filled, max_repeats=max_repeats, target_entropy=target_entropy)
    raw = F.pow(F.col("tokens").cast("double"), F.lit(alpha))
    small = F.broadcast if totals.count() <= BROADCAST_SOURCES else (lambda table: table)
    weight_sum, least_budget = filled.agg(F.sum(raw), F.max(F.col("tokens") / raw)).first()
    budget_tokens = float(budget) if budget is not None else (least_budget or 0.0) * (weight_sum or 0.0)
    weight = F.when(F.col("tokens") > 0, raw / F.lit(weight_sum or 1.0)).otherwise(0.0)
    # Rounding must not turn one whole epoch into slightly less.
    epochs = F.when(F.col("tokens") > 0, F.round(weight * budget_tokens / F.col("tokens"), 9)).otherwise(1.0)
    plan = totals.select(
        "_source",
        weight.alias("_weight"),
        epochs.alias("_epochs"),
        F.floor(epochs).cast("int").alias("_whole"),
        ((epochs - F.floor(epochs)) * F.col("tokens")).alias("_rest"),
        F.ceil(F.sqrt("rows")).cast("long").alias("_blocks"),
    )

    # The last epoch: which block, and which document in it, uses up the budget.
    last = light.join(small(plan.where("_rest > 0")), "_source").select(
        "_source", "_tokens", "_rest", *_position(F.col("_whole"), F.col("_blocks"), seed)
    )
    in_order = Window.partitionBy("_source").orderBy("_block")
    blocks = last.groupBy("_source", "_block").agg(F.sum("_tokens").alias("_held"), F.first("_rest").alias("_rest"))
    cut = (
        blocks.withColumn("_before", F.sum("_held").over(in_order) - F.col("_held"))
        .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_held")))
        .select("_source", "_block", "_before")
    )
    inside = Window.partitionBy("_source").orderBy("_order")
    ends = (
        last.join(cut, ["_source", "_block"])
        .withColumn("_upto", F.col("_before") + F.sum("_tokens").over(inside))
        .groupBy("_source")
        .agg(
            F.first("_block").alias("_cut_block"),
            F.max(F.when(F.col("_upto") <= F.col("_rest"), F.col("_order"))).alias("_cut_order"),
        )
    )
    plan = plan.join(ends, "_source", "left")

    placed = (
        measured.withColumn("_source", F.struct("source"))
        .join(small(plan), "_source")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_whole"))))
        .select("*", *_position(F.col("_epoch"), F.col("_blocks"), seed))
    )
    reached = (F.col("_epoch") < F.col("_whole")) | (
        (F.col("_rest") > 0)
        & (
            (F.col("_block") < F.col("_cut_block"))
            | ((F.col("_block") == F.col("_cut_block")) & (F.col("_order") <= F.col("_cut_order")))
        )
    )
    within = (F.col("_block") + (F.col("_order").cast("double") / 2.0**64 + 0.5)) / F.col("_blocks")
    return placed.where(reached).select(
        "_document.*", "_weight", "_epoch", ((F.col("_epoch") + within) / F.col("_epochs")).alias("_place")
    )


def _position(epoch: Column, blocks: Column, seed: int) -> list[Column]:
    """A document's block in an epoch's permutation, and its order inside the block."""
    drawn = F.xxhash64(F.col("_draw"), epoch.cast("int"), F.lit(seed))
    return [F.pmod(drawn, blocks).alias("_block"), F.xxhash64(drawn).alias("_order")]


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document of the ``documents`` table stands in a mix that repeats no source over four times."""
    return mix_sources(read_corpus(spark, tables_dir)).select(
        "doc_id",
        "source",
        F.col("_weight").alias("source_weight"),
        F.col("_epoch").alias("epoch"),
        F.col("_place").alias("place"),
    )
