"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics of labelled documents are cut into histogram bins, and a short
sequence of shallow trees is fitted to the log-loss gradient on those bins.  The fitted
trees are flattened into arrays, so a batch of documents walks down all
trees at once with numpy indexing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty

STATISTICS = (
    "log_words", "log_bytes", "mean_word", "upper", "digit", "space", "newline", "stop", "comma", "mark", "symbol",
    "other_bytes", "distinct_words", "top_word", "distinct_lines", "distinct_pairs", "symbol_words", "upper_words",
    "long_words", "kinds",
)
# Labelled documents used for fitting, at most; they are drawn by a hash of their id.
TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": _BYTES == 32,
    "newline": _BYTES == 10,
    "stop": _BYTES == ord("."),
    "comma": _BYTES == ord(","),
    "mark": np.isin(_BYTES, list(b"!?;:'\"()-")),
    "symbol": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "other_bytes": _BYTES >= 128,
}
_CLASS_ROWS = np.stack(list(_CLASSES.values())).astype(float)


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; an empty text has zeros."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(out, texts):
        words = text.split()
        if not words:
            continue
        raw = text.encode()
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        seen = Counter(words)
        lines = text.split("\n")
        n = len(words)
        row[:3] = np.log1p(n), np.log1p(len(raw)), len(text) / n
        row[3:12] = _CLASS_ROWS @ counts / len(raw)
        row[12:] = (
            len(seen) / n,
            max(seen.values()) / n,
            len(set(lines)) / len(lines),
            len(set(zip(words, words[1:]))) / max(1, n - 1),
            sum(k for w, k in seen.items() if not w[-1].isalnum() and w[-1] not in ".,") / n,
            sum(k for w, k in seen.items() if w.isupper() and len(w) > 1) / n,
            sum(k for w, k in seen.items() if len(w) > 20) / n,
            np.count_nonzero(counts),
        )
    return out


@dataclass(frozen=True)
class Trees:
    """Flattened trees: node arrays of all trees laid end to end; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = self.children[at, (x[rows, self.feature[at]] > self.limit[at]).astype(int)]
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit_trees(
    x: np.ndarray, y: np.ndarray, *, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, least: float = 2.0
) -> Trees:
    """Boost ``trees`` trees on 0/1 labels; ``least`` is the smallest hessian sum of a leaf.

    Labels of one kind only, or none, give a constant score.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)
    offsets = np.arange(x.shape[1]) * bins
    margin = np.full(len(y), base)
    roots, feature, limit, children, value = [], [], [], [], []

    def node() -> int:
        feature.append(0), limit.append(np.inf), value.append(0.0), children.append([len(value) - 1] * 2)
        return len(value) - 1

    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        open_nodes = [(node(), np.arange(len(y)), 0)]
        roots.append(open_nodes[0][0])
        while open_nodes:
            own, rows, level = open_nodes.pop()
            cells = (binned[rows] + offsets).ravel()
            size = bins * x.shape[1]
            g = np.bincount(cells, np.repeat(gradient[rows], x.shape[1]), size).reshape(-1, bins)
            h = np.bincount(cells, np.repeat(hessian[rows], x.shape[1]), size).reshape(-1, bins)
            all_g, all_h = gradient[rows].sum(), hessian[rows].sum()
            left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
            gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
            gain[(left_h < least) | (all_h - left_h < least)] = 0
            column, cut = np.unravel_index(gain.argmax(), gain.shape)
            if level == depth or gain[column, cut] <= 1e-6:
                value[own] = rate * all_g / (all_h + 1)
                margin[rows] += value[own]
                continue
            feature[own], limit[own] = int(column), edges[column][cut]
            below = binned[rows, column] <= cut
            children[own] = [node(), node()]
            open_nodes += [(children[own][0], rows[below], level + 1), (children[own][1], rows[~below], level + 1)]
    return Trees(np.array(roots), np.array(feature), np.array(limit), np.array(children), np.array(value), depth, base)


def held_out(remainder: int, parts: int, column: str = "doc_id") -> Column:
    """Whether crc32 of the id's decimal text leaves this remainder; false without an id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == remainder, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, *, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees to ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents that are not held out.

    At most ``training_rows`` labels are used, chosen by a hash of their id; others change nothing.
    Labels that are null, contradict each other or name no document are left out.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(1, 3))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
        .where("quality = _most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
        .select("doc_id", "quality")
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": list(text_statistics(batch["text"].tolist()))})

    rows = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", "text")
        .mapInPandas(measure, "quality int, x array<double>")
        .toPandas()
    )
    x = np.array(rows["x"].tolist()).reshape(-1, len(STATISTICS))
    order = np.lexsort((*x.T, rows["quality"]))  # the fit does not depend on the order rows arrive in
    return fit_trees(x[order], rows["quality"].to_numpy(float)[order])


def quality_score(model: Trees, column: str = "text") -> Column:
    """The probability (0 to 1) that a document is good, judged by its text alone.

    Null texts count as empty, and empty texts get a score like any other.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(text_statistics(texts.tolist())))

    # Nondeterministic only in name: it keeps a filter on the score from computing it again.
    return F.pandas_udf(score, "double").asNondeterministic()(text_or_empty(column))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = read_corpus(spark, tables_dir)
    model = fit_quality(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.select(
        F.col("doc_id"), held_out(1, 3).alias("held_out"), quality_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
