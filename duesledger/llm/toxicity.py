"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models predict the letters of a word from the four letters before. Each
has letter counts of its own; below that they share one set of backoff counts,
gathered from all texts, labelled or not, so an expression that neither has
seen often scores alike under both and says nothing. A word's evidence is the difference between its two log-likelihoods,
and a document is judged by the mean evidence of its most toxic words, whatever
its length: a few insults in a long text are still insults.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duesledger.plans.storage import store_once

ORDER = 5
DISCOUNT = 0.75
#: How many of a document's words judge it.
JUDGING_WORDS = 3
#: Words whose evidence is remembered by a task; the memory starts anew beyond that.
REMEMBERED = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")


def letter_grams(word: str) -> list[str]:
    """The word's letter sequences of length ORDER, with its start padded and its end marked."""
    padded = "^" * (ORDER - 1) + word + "$"
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


@dataclass
class ToxicityModel:
    """Evidence for toxicity (a log-likelihood ratio) by letter gram, and how it becomes a score."""

    grams: dict[str, float] = field(default_factory=dict)
    #: For grams that neither model has seen, by the letters before the last.
    contexts: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    middle: float = 3.0

    def word_evidence(self, word: str) -> float:
        return sum(
            self.grams[g] if g in self.grams else self.contexts.get(g[:-1], 0.0) for g in letter_grams(word)
        )


class _Remembered(dict):
    """Evidence by word, computed when first asked for."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = self.model.word_evidence(word)
        return value


def strongest_evidence(text: str | None, evidence: dict[str, float]) -> float:
    """The mean evidence of the text's JUDGING_WORDS most toxic words; missing and ordinary ones count as 0."""
    words = _LETTERS.findall(text.lower()) if text else []
    found = np.fromiter(map(evidence.__getitem__, words), dtype=float, count=len(words))
    if len(found) > JUDGING_WORDS:
        found = np.partition(found, -JUDGING_WORDS)[-JUDGING_WORDS:]
    return float(np.maximum(found, 0).sum() / JUDGING_WORDS)


def compare_models(toxic: dict[str, int], ordinary: dict[str, int], lower: dict[str, int]) -> ToxicityModel:
    """The two smoothed models' log-likelihood ratios, from letter gram counts of both classes.

    ``lower`` has the shared backoff counts: in how many different longer grams a shorter gram ends.
    """
    seen = toxic.keys() | ordinary.keys()
    totals, kinds = Counter(), Counter()
    for gram, count in lower.items():
        totals[gram[:-1]] += count
        kinds[gram[:-1]] += 1
    letters = kinds[""] + 1

    def shared(gram: str) -> float:
        if not gram:
            return 1 / letters
        context = gram[:-1]
        if not totals[context]:
            return shared(gram[1:])
        kept = max(lower.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds[context] * shared(gram[1:])
        return kept / totals[context]

    by_class = []
    for counts in (toxic, ordinary):
        total, kind = Counter(), Counter()
        for gram, count in counts.items():
            total[gram[:-1]] += count
            kind[gram[:-1]] += 1
        by_class.append((counts, total, kind))

    def backoff_share(total: Counter, kind: Counter, context: str) -> float:
        return DISCOUNT * kind[context] / total[context] if total[context] else 1.0

    def likelihood(counts: dict[str, int], total: Counter, kind: Counter, gram: str, backoff: float) -> float:
        context = gram[:-1]
        own = max(counts.get(gram, 0) - DISCOUNT, 0) / total[context] if total[context] else 0.0
        return own + backoff_share(total, kind, context) * backoff

    model = ToxicityModel()
    for gram in seen:
        backoff = shared(gram[1:])
        p_toxic, p_ordinary = (likelihood(*c, gram, backoff) for c in by_class)
        model.grams[gram] = math.log(p_toxic / p_ordinary)
    for context in {g[:-1] for g in seen}:
        p_toxic, p_ordinary = (backoff_share(total, kind, context) for _, total, kind in by_class)
        model.contexts[context] = math.log(p_toxic / p_ordinary)
    return model


def _count_grams(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letter gram counts of each batch of texts by class."""
    for part in parts:
        for toxic, texts in part.groupby("toxic")["text"]:
            words = Counter(w for text in texts if text for w in _LETTERS.findall(text.lower()))
            grams: Counter = Counter()
            for word, count in words.items():
                for gram in letter_grams(word):
                    grams[gram] += count
            yield pd.DataFrame({"gram": list(grams), "toxic": toxic, "n": list(grams.values())})


def _different_grams(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The letter grams of all texts, with few repeats."""
    words: set[str] = set()
    grams: set[str] = set()
    for part in parts:
        new_words = {w for text in part["text"] if text for w in _LETTERS.findall(text.lower())} - words
        new_grams = {gram for word in new_words for gram in letter_grams(word)} - grams
        for known, new in ((words, new_words), (grams, new_grams)):
            if len(known) >= REMEMBERED:
                known.clear()
            known |= new
        yield pd.DataFrame({"gram": list(new_grams)}, dtype="object")


def backoff_counts(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram`` and ``n``: in how many different longer grams of all ``texts`` a gram of up to ORDER - 1 letters ends.

    Only grams that the smoothing of ``grams`` (column ``gram``) needs are
    returned: those that share all but their last letter with an end of one.
    """
    found = texts.select("text").mapInPandas(_different_grams, "gram string").distinct()
    ends = F.transform(F.sequence(F.lit(2), F.lit(ORDER)), lambda n: F.right(F.col("gram"), n))
    counts = (
        found.select(F.explode(ends).alias("longer"))
        .distinct()
        .groupBy(F.substring("longer", 2, ORDER).alias("gram"))
        .agg(F.count("*").alias("n"))
        .withColumn("context", F.left("gram", F.char_length("gram") - 1))
    )
    middle = F.substring("gram", 2, ORDER - 2)
    contexts = F.transform(F.sequence(F.lit(0), F.lit(ORDER - 2)), lambda n: F.right(middle, n))
    needed = grams.select(F.explode(contexts).alias("context")).distinct()
    return counts.join(needed, "context", "left_semi").select("gram", "n")


def _evidence_udf(model: ToxicityModel):
    """A column function from text to evidence; the model travels in the function."""

    @F.pandas_udf(T.DoubleType())
    def evidence(texts: pd.Series) -> pd.Series:
        words = model.__dict__.setdefault("_words", _Remembered(model))
        return texts.map(lambda text: strongest_evidence(text, words)).astype("float64")

    return evidence


def _fit_score(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve through labelled evidence, slightly held back towards flat."""
    x = np.column_stack([evidence, np.ones_like(evidence)])
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, x.T @ (weight * (toxic - p)) - ridge @ beta)
        beta += step
        if abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(-beta[1] / beta[0]) if beta[0] > 1e-6 else 0.0


def train_toxicity(
    texts: DataFrame, labels: DataFrame, allowed: Column, max_documents_per_class: int = 5000
) -> ToxicityModel:
    """Learn from the labelled rows of ``texts`` (``doc_id``, ``text``) that ``allowed`` admits.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are passed
    over). Of each class, about ``max_documents_per_class`` documents are used,
    chosen by a hash of their id: three quarters for the models, one quarter to
    turn evidence into a score. The models' shared backoff counts come from all
    ``texts``, without their labels. Without toxic or without ordinary documents
    every text gets the same low score.
    """
    labelled = labels.filter(allowed & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    shares = {label: min(1.0, max_documents_per_class / n) for label, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("training sample")), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.filter(draw < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])).withColumn(
        "for_score", F.pmod(F.xxhash64("doc_id", F.lit("score")), F.lit(4)) == 0
    )
    # The sample's ids are bounded by max_documents_per_class, so they can go to every task.
    sample = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    counts = store_once(
        sample.filter(~F.col("for_score"))
        .select("text", "toxic")
        .mapInPandas(_count_grams, "gram string, toxic int, n long")
        .groupBy("gram")
        .agg(
            F.sum(F.when(F.col("toxic") == 1, F.col("n"))).alias("toxic"),
            F.sum(F.when(F.col("toxic") == 0, F.col("n"))).alias("ordinary"),
        )
    )
    counted = counts.toArrow().to_pydict()
    by_class = [
        {g: n for g, n in zip(counted["gram"], counted[label]) if n is not None} for label in ("toxic", "ordinary")
    ]
    if not all(by_class):
        return ToxicityModel()
    lower = backoff_counts(texts, counts).toArrow().to_pydict()
    model = compare_models(*by_class, dict(zip(lower["gram"], lower["n"])))
    held = (
        sample.filter("for_score").select("toxic", _evidence_udf(model)("text").alias("evidence")).toArrow().to_pandas()
    )
    if held["toxic"].nunique() == 2:
        toxic = held["toxic"].to_numpy(dtype=float)
        weight = np.where(toxic == 1, 1 / shares[1], 1 / shares[0])
        slope, middle = _fit_score(held["evidence"].to_numpy(), toxic, weight)
        if slope > 1e-6:
            model.slope, model.middle = slope, middle
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that ``text`` is toxic; texts without words count as ordinary."""
    return 1 / (1 + F.exp(-F.lit(model.slope) * (_evidence_udf(model)(text) - F.lit(model.middle))))
