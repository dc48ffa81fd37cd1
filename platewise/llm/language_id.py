"""Language identification in two steps: family, then language.

Linear support vector machines over the frequencies of short byte runs first
tell language families apart, then one machine for each pair of languages of a
family decides between close relatives by vote.  The machines are trained on a
bounded sample of labelled rows; every text is read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.grams import gram_codes, slots
from platewise.llm.store import bound_batches

UNKNOWN = "und"
# Families by language code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb",
    "romance": "fr es it pt ca gl ro oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi ur bn pa gu mr ne",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
SIZES = (1, 2, 3, 4)
BITS = 14
# Labelled rows of each language that the machines are trained on, about.
SAMPLE_ROWS = 500


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the text's byte runs and their weights, a vector of length 1."""
    counts = np.zeros(1 << BITS, np.float32)
    for size in SIZES:
        for codes in gram_codes(text, size):
            counts += np.bincount(slots(codes, BITS), minlength=1 << BITS)
    used = np.flatnonzero(counts)
    values = np.sqrt(counts[used])
    return used.astype(np.int32), values / max(1e-9, float(np.linalg.norm(values)))


def train_machine(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float = 10.0,
                  rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate descent on its dual."""
    weights, alpha = np.zeros(1 << BITS, np.float32), np.zeros(len(rows))
    # Each side counts as much as the other, however many rows it has.
    most = np.where(signs > 0, cost / max(1, (signs > 0).mean() * 2), cost / max(1e-9, (signs < 0).mean() * 2))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            used, values = rows[i]
            slope = signs[i] * float(weights[used] @ values) - 1
            new = min(max(alpha[i] - slope, 0.0), most[i])
            if new != alpha[i]:
                weights[used] += np.float32((new - alpha[i]) * signs[i]) * values
                alpha[i] = new
    return weights


@dataclass
class LanguageModel:
    """Pairs of classes with their machines, for the families and within each."""

    families: dict[str, list[str]]
    pairs: dict[tuple[str, str], np.ndarray]

    def _vote(self, classes: list[str], used: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, by margin where that ties, and how surely."""
        if len(classes) == 1:
            return classes[0], 1.0
        votes = dict.fromkeys(classes, 0.0)
        for a, b in combinations(classes, 2):
            first = 1 / (1 + np.exp(-4 * float(self.pairs[a, b][used] @ values)))
            votes[a] += (first > 0.5) + first * 1e-3
            votes[b] += (first <= 0.5) + (1 - first) * 1e-3
        best = max(classes, key=votes.__getitem__)
        sure = [self._sure(best, other, used, values) for other in classes if other != best]
        return best, min(sure)

    def _sure(self, best: str, other: str, used: np.ndarray, values: np.ndarray) -> float:
        pair = (best, other) if (best, other) in self.pairs else (other, best)
        margin = float(self.pairs[pair][used] @ values)
        return 1 / (1 + float(np.exp(-4 * (margin if pair[0] == best else -margin))))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 for a text that is null or has no letter."""
        if not text or not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        used, values = features(text.encode())
        family, sure = self._vote(sorted(self.families), used, values)
        language, surely = self._vote(self.families[family], used, values)
        return language, sure * surely


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from about ``sample`` texts of each language, chosen by their hash; copies count once."""
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r.lang: r.texts for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return LanguageModel({}, {})
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))))[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    @F.pandas_udf("slots binary, weights binary")
    def vectors(texts: pd.Series) -> pd.DataFrame:
        found = [features(x.encode()) for x in texts]
        return pd.DataFrame({"slots": [a.tobytes() for a, _ in found], "weights": [b.tobytes() for _, b in found]})

    by_language: dict[str, list] = {}
    for row in chosen.select("lang", vectors("text").alias("v")).collect():
        by_language.setdefault(row.lang, []).append(
            (np.frombuffer(row.v.slots, np.int32), np.frombuffer(row.v.weights, np.float32)))
    families: dict[str, list[str]] = {}
    for language in sorted(by_language):
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    groups = {family: [x for code in codes for x in by_language[code]] for family, codes in families.items()}
    pairs = {(a, b): _between(groups[a], groups[b]) for a, b in combinations(sorted(families), 2)}
    for codes in families.values():
        pairs |= {(a, b): _between(by_language[a], by_language[b]) for a, b in combinations(codes, 2)}
    return LanguageModel(families, pairs)


def _between(first: list, second: list) -> np.ndarray:
    return train_machine(first + second, np.repeat([1.0, -1.0], [len(first), len(second)]))


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) for each whole text: the language, or ``und``, and its confidence from 0 to 1."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(x) for x in texts], columns=["lang", "score"])

    return predict(text.cast("string"))


def _has_letter(text: Column) -> Column:

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: has_letter(x or "")).astype(bool)

    return found(text.cast("string"))


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a language; texts that are null or without letters go.

    Without labelled rows to learn languages from, every text with a letter stays.
    """
    model = fit(docs, text, lang)
    if not model.families:
        return docs.where(_has_letter(F.col(text)))
    return docs.where(predicted(F.col(text), model)["lang"] != UNKNOWN)
