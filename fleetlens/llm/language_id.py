"""Language identification with character language models.

Every language has an interpolated Kneser-Ney model of all four-letter sequences
in its labelled text, kept in sorted arrays of packed letters.  A text gets the
language whose model needs the fewest nats per letter for it, and is rejected if
even that one needs more than texts of that language do.

Models are split by the letter before the predicted one.  All sequences that a
probability is worked out from share that letter, so each part is built by one
task and read by itself; only single letters and discounts span the parts.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import held_out, read_table, written

ORDER = 4
#: Sequences of all languages that one part of the models holds, about.
PART_GRAMS = 1_000_000
#: Texts that are looked up together in each part.
TEXTS_AT_ONCE = 1000
#: A text may need so many nats per letter more than its language's mean, and
#: so many standard errors for its length.
MARGIN, ERRORS = 1.0, 6.0

_UNKNOWN = 1e-4  # probability of a letter that no model has met


@cache
def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def packed_grams(text: str | None) -> np.ndarray:
    """The sequence of four letters that ends at each letter or word end, 16
    bits a letter.  Letters are lower-cased; what stands between words counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where(letter_table()[codes], codes, 32)
    codes = np.concatenate(([32], codes, [32]))
    codes = codes[(codes != 32) | (np.append(0, codes[:-1]) != 32)].astype(np.uint64) & np.uint64(0xFFFF)
    if len(codes) < 3:
        return np.empty(0, dtype=np.uint64)
    grams = codes.copy()
    for back in range(1, ORDER):
        before = np.concatenate((np.full(min(back, len(codes)), 32, dtype=np.uint64), codes[:-back]))
        grams |= before << np.uint64(16 * back)
    return grams[1:]


def grouped_sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order with the sums of their values."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, *(np.bincount(at, weights=v, minlength=len(distinct)) for v in values)


def looked_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray], missing: float) -> np.ndarray:
    """The table's value of each key."""
    if not len(table[0]):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], missing)


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the models that each sequence belongs to."""
    return (grams >> np.uint64(16) & np.uint64(0xFFFF)) % np.uint64(parts)


class KneserNey:
    """Interpolated Kneser-Ney probabilities of a letter after up to three others,
    for the sequences of one part.

    ``discounts`` has one for each length; ``letters`` are single letters with the
    number of different letters that stand before them, over all parts."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        discounts: dict[int, float],
        letters: tuple[np.ndarray, np.ndarray],
    ):
        self.levels = []
        for order in range(ORDER, 0, -1):
            if order == 1:
                grams, counts = letters
            context = grams >> np.uint64(16)
            contexts, total, kinds = grouped_sums(context, counts, np.ones(len(counts)))
            share = (counts - discounts[order]) / looked_up(context, (contexts, total), 1)
            self.levels.append((order, (grams, share), (contexts, discounts[order] * kinds / total)))
            # shorter sequences count by how many different letters stand before them
            mask = np.uint64((1 << (16 * (order - 1))) - 1)
            grams, counts = grouped_sums(grams & mask, np.ones(len(grams)))
        self.levels.reverse()

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each sequence's last letter after the others."""
        chance = np.full(len(grams), _UNKNOWN)
        for order, shares, spare in self.levels:
            own = grams & np.uint64((1 << (16 * order)) - 1)
            chance = looked_up(own, shares, 0) + looked_up(own >> np.uint64(16), spare, 1) * chance
        return np.log(chance)


class ModelPart:
    """One part of all languages' models, with a common table for the sequences they know."""

    def __init__(self, models: Sequence[KneserNey], known: np.ndarray):
        self.models, self.known = models, known
        self.table = self.log_probabilities(known).astype(np.float32)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([model.log_probability(grams) for model in self.models], axis=1)

    def summed(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of all the sequences in each language."""
        at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        new = self.known[at] != grams
        sums = self.table[at[~new]].sum(axis=0, dtype=np.float64)
        if new.any():
            sums += self.log_probabilities(grams[new]).sum(axis=0)
        return sums


@lru_cache(maxsize=1)
def model_part(name: str) -> ModelPart:
    """A part from the files that the session hands to its workers; one is held at a time."""
    with open(SparkFiles.get(name), "rb") as file:
        return pickle.load(file)


class LanguageModels:
    """Models of all languages: the files of their parts, and the nats per letter
    that each language's own text needs."""

    def __init__(self, languages: Sequence[str], files: Sequence[str], mean: np.ndarray, spread: np.ndarray):
        self.languages, self.files, self.mean, self.spread = languages, files, mean, spread

    def identify(self, texts: Sequence[str | None]) -> Iterator[tuple[str, float, float | None, bool]]:
        """For each text: language, its probability were the text of at most 40
        letters, nats per letter, and whether the text is rejected."""
        found = [packed_grams(text) for text in texts]
        sums = np.zeros((len(found), len(self.languages)))
        for i, file in enumerate(self.files):
            for grams, total in zip(found, sums, strict=True):
                own = grams[part_of(grams, len(self.files)) == i]
                if len(own):
                    total += model_part(file).summed(own)
        for grams, total in zip(found, sums, strict=True):
            if not len(grams):
                yield "und", 0.0, None, True
                continue
            needs = -total / len(grams)
            best = int(needs.argmin())
            score = 1 / np.exp((needs[best] - needs) * min(len(grams), 40)).sum()
            limit = self.mean[best] + MARGIN + ERRORS * self.spread[best] / np.sqrt(len(grams))
            yield self.languages[best], float(score), float(needs[best]), bool(needs[best] > limit)


def count_grams(labelled: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: how often each language has each sequence of four letters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                sums = None
                for start in range(0, len(part), 250):
                    grams = np.concatenate([packed_grams(t) for t in part["text"].iloc[start : start + 250]])
                    found, n = np.unique(grams, return_counts=True)
                    if sums is not None:
                        found, n = grouped_sums(np.append(sums[0], found), np.append(sums[1], n))
                    sums = found, n
                yield pd.DataFrame({"lang": lang, "gram": sums[0].view(np.int64), "n": sums[1].astype(np.int64)})

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    return rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame) -> LanguageModels | None:
    """Models from all rows of ``labelled(text, lang)`` with a lang, or None without any."""
    counts = written(count_grams(labelled), "letter-sequences")
    parts = -(-counts.count() // PART_GRAMS)
    if not parts:
        return None
    discounts: dict[str, dict[int, float]] = {}
    level = counts
    for order in range(ORDER, 0, -1):
        for lang, once, twice in level.groupBy("lang").agg(F.expr("count_if(n = 1)"), F.expr("count_if(n = 2)")).collect():
            discounts.setdefault(lang, {})[order] = once / (once + 2 * twice) if once and twice else 0.5
        if order > 1:
            shorter = F.col("gram").bitwiseAND((1 << (16 * (order - 1))) - 1).alias("gram")
            level = level.select("lang", shorter).groupBy("lang", "gram").agg(F.count("*").alias("n"))
    # at most 65,536 letters a language
    letters = {
        lang: (part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy().astype(float))
        for lang, part in level.toPandas().sort_values("gram").groupby("lang")
    }
    languages = sorted(discounts)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        own = {}
        for lang in languages:
            part = rows[rows["lang"] == lang]
            grams = part["gram"].to_numpy().view(np.uint64)
            order = np.argsort(grams)
            own[lang] = grams[order], part["n"].to_numpy().astype(float)[order]
        models = [KneserNey(*own[lang], discounts[lang], letters[lang]) for lang in languages]
        built = ModelPart(models, np.unique(rows["gram"].to_numpy().view(np.uint64)))
        usual = []
        for i, lang in enumerate(languages):
            grams, n = own[lang]
            needs = -built.table[np.searchsorted(built.known, grams), i].astype(float)
            usual += [n.sum(), n @ needs, n @ needs**2]
        return pd.DataFrame({"part": rows["part"].iloc[:1], "model": [pickle.dumps(built)], "usual": [usual]})

    letter = F.shiftrightunsigned("gram", 16).bitwiseAND(0xFFFF)
    built = counts.withColumn("part", letter % parts).groupBy("part").applyInPandas(
        build, "part long, model binary, usual array<double>"
    )
    name = f"languages-{uuid.uuid4().hex}"
    files, usual = {}, np.zeros((len(languages), 3))
    for row in built.toLocalIterator():
        files[row["part"]] = f"{name}-{row['part']}"
        usual += np.reshape(row["usual"], usual.shape)
        # the session's own folder for such files, which goes when it ends
        path = os.path.join(SparkFiles.getRootDirectory(), files[row["part"]])
        with open(path, "wb") as file:
            file.write(row["model"])
        labelled.sparkSession.sparkContext.addFile(path)
    n, needs, squares = usual.T
    mean = needs / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0))
    # letters that no language has are unknown to every part alike
    some = next(iter(files.values()))
    return LanguageModels(languages, [files.get(i, some) for i in range(parts)], mean, spread)


def language_finder(labelled: DataFrame) -> Callable[[str], Column]:
    """A function of a text column, learned from ``labelled(text, lang)``, that gives
    ``lang_pred, score, nats_per_letter, rejected``.

    Null texts and texts without letters are ``und`` with score 0 and rejected,
    as is every text if nothing is labelled.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(learn_languages(labelled))

    @F.pandas_udf("lang_pred string, score double, nats_per_letter double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        models = shared.value
        if models:
            starts = range(0, len(texts), TEXTS_AT_ONCE)
            rows = [row for i in starts for row in models.identify(texts.iloc[i : i + TEXTS_AT_ONCE])]
        else:
            rows = [("und", 0.0, None, True)] * len(texts)
        return pd.DataFrame(rows, columns=["lang_pred", "score", "nats_per_letter", "rejected"])

    return identify


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score, nats_per_letter, rejected)`` for every row of
    ``docs``; only ``text`` is looked at.  See :func:`language_finder`."""
    return docs.select("doc_id", language_finder(labelled)("text").alias("found")).select("doc_id", "found.*")


def known_language_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is found and not rejected."""
    return docs.where(~language_finder(labelled)("text")["rejected"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them is kept from learning."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "nats_per_letter", "rejected"
    )
