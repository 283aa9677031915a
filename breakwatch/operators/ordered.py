"""Ordered per-group scans that stay parallel when one group is huge.

Most questions about time cards are asked of the ordered sequence of rows of
one employee-day: the next card's start, the previous card's end, the hours
worked before a card, the card's position in the day.  Spark answers these with
window functions partitioned by the group, which puts each group in a single
task.  That is fine for ordinary employee-days (a handful of rows) but not for
a shared badge or an unmapped id that may carry a large share of all rows.

``ordered_group_scan`` therefore counts rows per group first (a partial,
map-side aggregate over the key columns only) and treats groups above
``hot_rows`` differently: their rows are cut into chunks by a caller-supplied
chunk column that never decreases along the group order (for example the start
minute).  Each chunk is scanned on its own, a small per-chunk summary is scanned
across the group, and the two are combined.  The combined result is identical
to the plain window result; only the work is spread over many tasks.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breakwatch.sources.sinks import use_shared_checkpoints

# Groups with more rows than this are split into chunks.
DEFAULT_HOT_ROWS = 100_000

_RUNNING = {"sum", "max", "count"}


def _running_agg(fn: str, col: Column) -> Column:
    if fn == "sum":
        return F.sum(col)
    if fn == "max":
        return F.max(col)
    return F.count(col)


def ordered_group_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    lead: Mapping[str, str] | None = None,
    lag: Mapping[str, str] | None = None,
    running: Mapping[str, tuple[str, str]] | None = None,
    position: str | None = None,
    distinct_on: str | None = None,
    chunk: Column | None = None,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    group_source: DataFrame | None = None,
) -> DataFrame:
    """Add ordered-window columns per group of ``keys``, rows ordered by ``order``.

    ``order`` lists column names sorted ascending with NULLs first; it must end
    in a unique column so that the order is total.  Groups compare NULL keys
    as equal, so NULL keys form groups of their own.

    - ``lead``: output name -> column; the value on the next row of the group
      (NULL on the last row).
    - ``lag``: output name -> column; the value on the previous row.
    - ``running``: output name -> (``sum``|``max``|``count``, column) over the
      strictly earlier rows of the group, NULLs skipped; NULL (0 for count)
      when there is nothing to aggregate.
    - ``position``: output name for the 1-based row number in the group.
    - ``distinct_on``: drop a row whose value in this column equals the
      previous row's (exact re-deliveries sort next to each other because the
      order ends in this column).
    - ``chunk``: a column that never decreases along ``order`` within a group;
      required to split hot groups.  With ``chunk=None`` or ``hot_rows=None``
      every group is scanned whole.
    - ``group_source``: a table with ``keys`` from which ``df`` was made.  Hot
      groups are looked for there, so the joins and scans behind ``df`` do not run
      for it, and all scans with one source share one lookup.
    """
    spec = _Spec(keys, order, lead or {}, lag or {}, running or {}, position, distinct_on)
    if chunk is None or hot_rows is None:
        return _scan_whole(df, spec)
    group = F.struct(*[F.col(k) for k in keys]).alias("_gk")
    keyed = df.select("*", group)
    hot_groups = _hot_groups((df if group_source is None else group_source).select(group), hot_rows)
    if hot_groups is None:
        return _scan_whole(df, spec)
    flagged = keyed.join(hot_groups, "_gk", "left")
    cold = flagged.where(F.col("_hot").isNull()).drop("_hot", "_gk")
    hot = flagged.where(F.col("_hot").isNotNull()).drop("_hot")
    whole = _scan_whole(cold, spec)
    split = _scan_split(hot.withColumn("_chunk", chunk), spec)
    return whole.unionByName(split)


# Rows drawn per hot group, on average, when looking for hot groups.
_SAMPLED_ROWS_PER_HOT_GROUP = 1_000
# Largest number of hot groups collected and broadcast as a list.
_MAX_LISTED_HOT_GROUPS = 10_000


# Hot-group lists by the plan they were found for.  Reusing one only steers
# how groups are scanned, never what the scan returns, so a list that is
# out of date costs speed, not correctness.
_HOT_LISTS: OrderedDict = OrderedDict()
_HOT_LIST_CACHE_SIZE = 64


def _hot_groups(groups: DataFrame, hot_rows: int) -> DataFrame | None:
    key = (groups.semanticHash(), tuple(sorted(groups.inputFiles())), hot_rows)
    if key in _HOT_LISTS:
        _HOT_LISTS.move_to_end(key)
        listed, schema = _HOT_LISTS[key]
    else:
        listed, schema = _find_hot_groups(groups, hot_rows)
        _HOT_LISTS[key] = (listed, schema)
        if len(_HOT_LISTS) > _HOT_LIST_CACHE_SIZE:
            _HOT_LISTS.popitem(last=False)
    if listed is None:
        return None
    if isinstance(listed, DataFrame):
        return listed
    return F.broadcast(groups.sparkSession.createDataFrame(listed, schema))


def _find_hot_groups(groups: DataFrame, hot_rows: int):
    """Groups with more than about ``hot_rows`` rows, or None when there are none.

    Counting every group exactly would cost a full aggregation; a seeded
    Bernoulli sample of the key column is enough, because the choice only
    decides how a group is scanned, never what the scan returns.  A group of
    ``hot_rows`` rows contributes about a thousand sampled rows, so the test
    is stable; for small thresholds the sample is the whole table.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / max(hot_rows, 1))
    threshold = hot_rows * fraction * (0.5 if fraction < 1.0 else 1.0)
    source = groups
    if fraction < 1.0:
        source = source.sample(fraction=fraction, seed=17)
    candidates = (
        source.groupBy("_gk")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(threshold))
        .select("_gk", F.lit(True).alias("_hot"))
    )
    listed = candidates.limit(_MAX_LISTED_HOT_GROUPS + 1).collect()
    if not listed:
        return None, None
    if len(listed) <= _MAX_LISTED_HOT_GROUPS:
        return listed, candidates.schema
    # Too many hot groups to list: store them once, so that every branch reads the
    # same groups, and let adaptive execution pick the join strategy from their size.
    use_shared_checkpoints(groups.sparkSession)
    return candidates.checkpoint(), None


class _Spec:
    def __init__(self, keys, order, lead, lag, running, position, distinct_on):
        for fn, _ in running.values():
            if fn not in _RUNNING:
                raise ValueError(f"running aggregate must be one of {_RUNNING}, got {fn!r}")
        self.keys = list(keys)
        self.order = list(order)
        self.lead = dict(lead)
        self.lag = dict(lag)
        self.running = dict(running)
        self.position = position
        self.distinct_on = distinct_on


def _drop_copies(df: DataFrame, w: Window, column: str) -> DataFrame:
    prev = F.lag(F.col(column)).over(w)
    return df.withColumn("_prev_copy", prev).where(
        ~F.col("_prev_copy").eqNullSafe(F.col(column))
    ).drop("_prev_copy")


def _scan_whole(df: DataFrame, spec: _Spec) -> DataFrame:
    w = Window.partitionBy(*spec.keys).orderBy(*spec.order)
    if spec.distinct_on:
        df = _drop_copies(df, w, spec.distinct_on)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.lead(F.col(c)).over(w).alias(o) for o, c in spec.lead.items()]
    cols += [F.lag(F.col(c)).over(w).alias(o) for o, c in spec.lag.items()]
    for o, (fn, c) in spec.running.items():
        agg = _running_agg(fn, F.col(c)).over(earlier)
        cols.append((F.coalesce(agg, F.lit(0)) if fn == "count" else agg).alias(o))
    if spec.position:
        cols.append(F.row_number().over(w).cast("long").alias(spec.position))
    return df.select("*", *cols)


def _scan_split(df: DataFrame, spec: _Spec) -> DataFrame:
    # Local pass: one window per chunk.
    df = df.withColumn("_ck", F.struct(F.col("_gk"), F.col("_chunk")))
    w = Window.partitionBy(*spec.keys, "_chunk").orderBy(*spec.order)
    if spec.distinct_on:
        df = _drop_copies(df, w, spec.distinct_on)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    local = [F.lead(F.col(c)).over(w).alias(f"_ll_{o}") for o, c in spec.lead.items()]
    local += [F.lag(F.col(c)).over(w).alias(f"_lg_{o}") for o, c in spec.lag.items()]
    local += [
        _running_agg(fn, F.col(c)).over(earlier).alias(f"_lr_{o}")
        for o, (fn, c) in spec.running.items()
    ]
    local += [
        F.row_number().over(w).cast("long").alias("_lpos"),
        F.lead(F.lit(True)).over(w).isNull().alias("_llast"),
    ]
    scanned = df.select("*", *local)

    # Chunk summaries: first and last values, totals and row counts.
    summary = [
        F.max(F.when(F.col("_lpos") == 1, F.col(c))).alias(f"_first_{o}")
        for o, c in spec.lead.items()
    ]
    summary += [
        F.max(F.when(F.col("_llast"), F.col(c))).alias(f"_last_{o}")
        for o, c in spec.lag.items()
    ]
    summary += [
        _running_agg(fn, F.col(c)).alias(f"_tot_{o}") for o, (fn, c) in spec.running.items()
    ]
    summary.append(F.count(F.lit(1)).alias("_rows"))
    chunks = scanned.groupBy(*spec.keys, "_chunk").agg(*summary)

    # Scan the chunk summaries along each group.
    wc = Window.partitionBy(*spec.keys).orderBy("_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.lead(F.col(f"_first_{o}")).over(wc).alias(f"_nx_{o}") for o in spec.lead]
    offsets += [F.lag(F.col(f"_last_{o}")).over(wc).alias(f"_pv_{o}") for o in spec.lag]
    for o, (fn, _) in spec.running.items():
        agg = F.max(F.col(f"_tot_{o}")) if fn == "max" else F.sum(F.col(f"_tot_{o}"))
        offsets.append(agg.over(before).alias(f"_off_{o}"))
    offsets.append(F.sum(F.col("_rows")).over(before).alias("_pos_off"))
    chunk_offsets = chunks.select(
        F.struct(F.struct(*[F.col(k) for k in spec.keys]), F.col("_chunk")).alias("_ck"), *offsets
    )

    joined = scanned.join(chunk_offsets, "_ck")
    out = []
    for o in spec.lead:
        out.append(F.when(F.col("_llast"), F.col(f"_nx_{o}")).otherwise(F.col(f"_ll_{o}")).alias(o))
    for o in spec.lag:
        out.append(
            F.when(F.col("_lpos") == 1, F.col(f"_pv_{o}")).otherwise(F.col(f"_lg_{o}")).alias(o)
        )
    for o, (fn, _) in spec.running.items():
        lr, off = F.col(f"_lr_{o}"), F.col(f"_off_{o}")
        if fn == "max":
            val = F.greatest(lr, off)
        elif fn == "count":
            val = lr + F.coalesce(off, F.lit(0))
        else:
            val = F.when(lr.isNull() & off.isNull(), F.lit(None)).otherwise(
                F.coalesce(lr, F.lit(0)) + F.coalesce(off, F.lit(0))
            )
        out.append(val.alias(o))
    if spec.position:
        out.append((F.col("_lpos") + F.coalesce(F.col("_pos_off"), F.lit(0))).cast("long").alias(spec.position))
    base = [c for c in df.columns if c not in ("_ck", "_chunk", "_gk")]
    return joined.select(*base, *out)
