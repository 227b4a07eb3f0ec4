"""Toxic text, learned from confirmed examples and unlabelled text.

Unlabelled text holds toxic text too, so it does not stand for clean text.  The
risk that a classifier is trained on takes the toxic share out of the unlabelled
text's risk, by the class prior, and does not let the rest fall below zero.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import held_out, read_table

#: Texts learned from at most: confirmed toxic ones, and unlabelled ones.
TOXIC_TEXTS, UNLABELLED_TEXTS = 4_000, 12_000
#: A feature must occur in so many of the toxic texts.
LEAST_TEXTS = 5
#: And in so many times the share of the toxic texts that it has of the unlabelled ones.
LEAST_RATIO = 3
#: Beginnings of words that are features besides the words themselves.
STEMS = (4, 5, 6)
#: Score from which a text counts as toxic.
TOXIC_SCORE = 0.7

_WORDS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Checksums of a word and of its beginnings."""
    return [zlib.crc32(word.encode()), *(zlib.crc32(f"{word[:n]}-".encode()) for n in STEMS if len(word) >= n)]


def text_features(text: str | None) -> np.ndarray:
    """The distinct features of a text's words in lower case."""
    words = set(_WORDS.findall((text or "").lower()))
    return np.unique(np.array([f for w in words for f in word_features(w)], dtype="<u4"))


def fit_positive_unlabelled(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, decay: float = 1e-3
) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the bias of a logistic classifier.

    Minimises the non-negative positive-unlabelled risk with Adam: ``prior``
    times the toxic texts' risk as toxic, plus the unlabelled texts' risk as
    clean less ``prior`` times that of the toxic ones, which is kept from falling below zero.
    """
    met, texts = np.unique(np.concatenate(toxic), return_counts=True)
    common, elsewhere = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(common, met), len(common) - 1)
    share = np.where(common[at] == met, elsewhere[at], 0) / len(unlabelled)
    vocabulary = met[(texts >= LEAST_TEXTS) & (texts / len(toxic) >= LEAST_RATIO * share)]
    if not len(vocabulary):
        return vocabulary, np.zeros(0), float(np.log(prior / (1 - prior)))
    rows, columns = [], []
    for i, features in enumerate([*toxic, *unlabelled]):
        at = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
        known = at[vocabulary[at] == features]
        rows.append(np.full(len(known), i))
        columns.append(known)
    row, column = np.concatenate(rows), np.concatenate(columns)
    n, positive = len(toxic) + len(unlabelled), np.arange(len(toxic) + len(unlabelled)) < len(toxic)
    weights, bias = np.zeros(len(vocabulary)), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(vocabulary) + 1))
    for step in range(1, steps + 1):
        raw = np.bincount(row, weights=weights[column], minlength=n) + bias
        chance = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        as_clean = np.logaddexp(0, raw)
        rest = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        slope_rest = np.where(positive, -prior * chance / len(toxic), chance / len(unlabelled))
        if rest < 0:
            slope = -slope_rest
        else:
            slope = slope_rest + np.where(positive, prior * (chance - 1) / len(toxic), 0)
        change = np.append(np.bincount(column, weights=slope[row], minlength=len(weights)) + decay * prior * weights / 10, slope.sum())
        moments[0] += 0.1 * (change - moments[0])
        moments[1] += 0.01 * (change**2 - moments[1])
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    return vocabulary, weights, float(bias)


class ToxicityClassifier:
    """Scores texts; a word's weight is summed up once and remembered."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, bias: float):
        self.weights = dict(zip(vocabulary.tolist(), weights.tolist(), strict=True))
        self.bias = bias

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability of each text to be toxic; a null text counts as an empty one."""
        known: dict[str, frozenset[int]] = {}
        raw = []
        for text in texts:
            words = set(_WORDS.findall((text or "").lower()))
            for word in words.difference(known):
                known[word] = frozenset(f for f in word_features(word) if f in self.weights)
            raw.append(self.bias + sum(map(self.weights.__getitem__, frozenset().union(*map(known.__getitem__, words)))))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    """A classifier from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Learns from at most ``TOXIC_TEXTS`` confirmed toxic and ``UNLABELLED_TEXTS``
    other documents, the same in every run.  The class prior is the toxic share
    of all labels.  Without toxic examples every text gets that prior as its score.
    """
    order = F.xxhash64("doc_id")
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    total, share = marked.agg(F.count("*"), F.avg("toxic")).first()
    prior = min(max(share if total else 0.05, 0.001), 0.999)
    # at most TOXIC_TEXTS and UNLABELLED_TEXTS ids
    toxic = marked.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(TOXIC_TEXTS)
    others = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(order, "doc_id").limit(UNLABELLED_TEXTS)
    chosen = toxic.withColumn("confirmed", F.lit(True)).union(others.withColumn("confirmed", F.lit(False)))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "confirmed": batch["confirmed"],
                "features": [text_features(t).tobytes() for t in batch["text"]],
            })

    rows = docs.join(F.broadcast(chosen), "doc_id").select("confirmed", "text")
    found = rows.mapInPandas(featured, "confirmed boolean, features binary").toPandas()
    sets = {k: [np.frombuffer(x, "<u4") for x in found["features"][found["confirmed"] == k]] for k in (True, False)}
    if not sets[True] or not sets[False]:
        return ToxicityClassifier(np.zeros(0, dtype="<u4"), np.zeros(0), float(np.log(prior / (1 - prior))))
    return ToxicityClassifier(*fit_positive_unlabelled(sets[True], sets[False], prior))


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """A function of a text column that gives its toxicity from 0 to 1; see :func:`learn_toxicity`."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts), dtype="float64")

    return score


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, by a classifier learned from ``labels``."""
    return docs.where(toxicity_scorer(docs, labels)("text") < TOXIC_SCORE)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is kept from learning."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    labels = read_table(spark, root, "labels", "doc_id", "toxic").where(~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_scorer(docs, labels)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
