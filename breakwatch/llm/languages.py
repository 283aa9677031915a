"""Language identification with string kernels.

Two texts are alike when they contain the same character n-grams of one to three
letters, however often: the blended-spectrum presence kernel is the number of
n-grams that both have, divided by the geometric mean of what each has.  A
small set of landmark texts spans the kernel's space (Nystroem's method), and
kernel ridge regression fits one score for each language against all others.
Scoring a batch takes two matrix products: with the landmarks, then with the fitted weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, text_or_empty
from breakwatch.llm.quality import held_out

UNDETERMINED = "und"
# N-grams are hashed to this many places.
PLACES_BITS = 14
# Labelled documents used for fitting, at most, and how many of them are landmarks.
TRAINING_ROWS = 4_000
LANDMARKS = 128
_ROWS_EACH = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_presence(texts: list[str]) -> np.ndarray:
    """A row of 0 and 1 for each text: which n-grams of its lower-case letters occur.

    Everything but letters separates words.  A text without letters has no n-gram.
    """
    out = np.zeros((len(texts), 1 << PLACES_BITS), np.float32)
    shift = np.uint32(32 - PLACES_BITS)
    for row, text in zip(out, texts):
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        letters = _letters()[codes]
        if not letters.any():
            continue
        codes = np.where(letters, codes, np.uint32(32))
        rolled = codes * np.uint32(0x9E3779B1)
        row[rolled >> shift] = 1
        for n in (1, 2):
            rolled = (rolled[:-1] ^ codes[n:]) * np.uint32(0x85EBCA6B) + np.uint32(n)
            row[rolled >> shift] = 1
    return out


def _kernel(x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(x.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1), 1))
    return (x @ landmarks.T) / sizes


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 without letters."""
        names, scores = [], []
        for i in range(0, len(texts), _ROWS_EACH):
            x = ngram_presence(texts[i : i + _ROWS_EACH])
            margins = _kernel(x, self.landmarks) @ self.weights
            best = margins.argmax(axis=1)
            known = x.any(axis=1)
            names.append(np.where(known, np.array(self.languages, dtype=object)[best], UNDETERMINED))
            top = margins[np.arange(len(x)), best]
            scores.append(np.where(known, np.clip((top + 1) / 2, 0, 1), 0.0))
        return np.concatenate(names), np.concatenate(scores)


def fit_languages(x: np.ndarray, languages: np.ndarray, *, landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on presence rows ``x``.

    Landmarks are taken in turn from every language, so rare ones have theirs.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((1, x.shape[1]), np.float32), np.zeros((1, 1)))
    turn = pd.Series(languages).groupby(languages).cumcount().to_numpy()
    marks = x[np.lexsort((languages, turn))[:landmarks]]
    features = _kernel(x, marks).astype(float)
    targets = np.where(languages[:, None] == np.array(names, dtype=object), 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    own = np.array([1 / (languages == name).sum() for name in languages])[:, None]
    left = features.T @ (features * own) + ridge * (_kernel(marks, marks) + 1e-3 * np.eye(len(marks)))
    return LanguageModel(names, marks, np.linalg.solve(left, features.T @ (targets * own)))


def learn_languages(docs: DataFrame, *, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of documents that are not held out.

    At most ``training_rows`` documents are used, the same number of each language if there are enough, chosen by a
    hash of their id.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(2, 4))
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(training_rows).collect()
    each = max(1, training_rows // max(1, len(counts)))
    # Draw by hash, somewhat above the number wanted, so that few rows are left to sort.
    odds = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, 1.5 * each / r["count"] + 20 / r["count"]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.packbits(ngram_presence([t])[0] > 0).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "draw": batch["draw"], "bits": rows})

    if not counts:
        return fit_languages(np.zeros((0, 1 << PLACES_BITS), np.float32), np.zeros(0, object))
    rows = (
        usable.select("lang", "text", draw.alias("draw"))
        .where(F.col("draw") < odds[F.col("lang")])
        .mapInPandas(measure, "lang string, draw double, bits binary")
        .toPandas()
        .sort_values(["draw", "lang", "bits"])
        .groupby("lang")
        .head(each)
    )
    x = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8)).reshape(len(rows), -1).astype(np.float32)
    filled = x.any(axis=1)
    return fit_languages(x[filled], rows["lang"].to_numpy(object)[filled])


def language_of(model: LanguageModel, column: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` for each whole text."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    return F.pandas_udf(predict, "lang string, score double").asNondeterministic()(text_or_empty(column))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_corpus(spark, tables_dir)
    found = docs.select("doc_id", held_out(2, 4).alias("held_out"), language_of(learn_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
