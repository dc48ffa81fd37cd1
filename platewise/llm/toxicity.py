"""Toxicity by two Kneser-Ney language models, one for each class.

A word counts by the word before it where enough texts have both, and else by
itself, so that phrases made of ordinary words are learned.  By itself, it is read
in two units: its first ``START`` letters, then the rest.  Each
model gives the probability of a unit after the one before it within the word:
the class's own discounted counts, with the rest of the mass spread by backoff
counts that both classes share.  A rare expression thus counts by what is known
of its beginning, and units that neither class has seen cancel out.  The
difference of the log-likelihoods in the two models, divided by length, is taken
over every run of ``PASSAGE`` words of the whole text, and the highest counts: a
text is as toxic as its worst passage, however long it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.store import bound_batches, store

START = 4
PASSAGE = 5
DISCOUNT = 0.75
# Texts of the sample that must have a pair of words for it to count: what fewer have is mostly chance.
# LEAST_REST is the mass that a word leaves for others after it at least.
PAIR_TEXTS = 20
LEAST_REST = 0.01
# Labelled rows of each class that the models are trained on, about.
SAMPLE_ROWS = 4000
# Of those, one in so many is kept to fit the scale of the scores.
SCALE_PART = 5
THRESHOLD = 0.3
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Log-likelihood differences: of known words, of other words by their start, and of the rest.

    ``pairs`` has those of words after a certain other one, and ``after`` what to
    add for any further word after it.
    """

    words: dict[str, float] = field(default_factory=dict)
    starts: dict[str, float] = field(default_factory=dict)
    other: float = 0.0
    pairs: dict[tuple[str, str], float] = field(default_factory=dict)
    after: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, text: str | None) -> float:
        """Toxic less ordinary log-likelihood for each word, in the passage where it is highest."""
        words, starts, other, pairs, after = self.words, self.starts, self.other, self.pairs, self.after
        found = WORD.findall((text or "").lower())
        values = [words[w] if w in words else starts.get(w[:START], other) for w in found]
        for i, pair in enumerate(zip(found, found[1:]), 1):
            if pair[0] in after:
                values[i] = pairs[pair] if pair in pairs else values[i] + after[pair[0]]
        if len(values) <= PASSAGE:
            return sum(values) / PASSAGE
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return float((sums[PASSAGE:] - sums[:-PASSAGE]).max()) / PASSAGE

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, 0 to 1."""
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * self.difference(text) + self.offset))))


Both = tuple[float, float]  # of the toxic and of the ordinary class


def _unit_likelihoods(counts: dict[str, Both], before: int, end: int | None) -> tuple[dict[str, Both], dict[str, Both]]:
    """For the unit of each word from ``before`` to ``end``: its likelihoods, and the mass left for unseen ones by context.

    ``counts`` has the toxic and ordinary counts of each word.
    """
    own, total, kinds = Counter(), Counter(), Counter()
    ways: Counter = Counter(word[:end] for word in counts)
    for word, both in counts.items():
        for label, n in enumerate(both):
            own[label, word[:end]] += n
            total[label, word[:before]] += n
    all_ways: Counter = Counter()
    for unit, n in ways.items():
        all_ways[unit[:before]] += n
        for label in (0, 1):
            kinds[label, unit[:before]] += own[label, unit] > 0

    def rest(label: int, context: str) -> float:
        return DISCOUNT * kinds[label, context] / total[label, context] if total[label, context] else 1.0

    def likelihood(label: int, unit: str) -> float:
        context = unit[:before]
        seen = max(own[label, unit] - DISCOUNT, 0) / total[label, context] if total[label, context] else 0.0
        return seen + rest(label, context) * ways[unit] / all_ways[context]

    return ({unit: (likelihood(0, unit), likelihood(1, unit)) for unit in ways},
            {context: (rest(0, context), rest(1, context)) for context in all_ways})


def _difference(*factors: Both) -> float:
    return sum(math.log(toxic / ordinary) for toxic, ordinary in factors)


def train(counts: dict[str, Both], pairs: dict[tuple[str, str], Both] | None = None) -> ToxicityModel:
    """The model of words, and of words after others, with their counts in toxic and in ordinary texts."""
    starts, unseen = _unit_likelihoods(counts, 0, START)
    wholes, rests = _unit_likelihoods(counts, START, None)
    seen = {pair: tuple(max(n - DISCOUNT, 0) / max(of, n, 1) for n, of in zip(both, counts[pair[0]]))
            for pair, both in (pairs or {}).items()}
    left: dict[str, Both] = {}
    for (first, _), (toxic, ordinary) in seen.items():
        rest = left.get(first, (1.0, 1.0))
        left[first] = rest[0] - toxic, rest[1] - ordinary

    def after(first: str, word: str) -> Both:
        alone = [a * b for a, b in zip(starts[word[:START]], wholes[word])]
        return tuple(own + max(rest, LEAST_REST) * one for own, rest, one in zip(seen[first, word], left[first], alone))

    return ToxicityModel({word: _difference(starts[word[:START]], wholes[word]) for word in counts},
                         {start: _difference(both, rests[start]) for start, both in starts.items()},
                         _difference(unseen[""]) if unseen else 0.0, {pair: _difference(after(*pair)) for pair in seen},
                         {first: _difference([max(rest, LEAST_REST) for rest in both]) for first, both in left.items()})


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        sample: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from about ``sample`` texts of each class, chosen by their hash.

    ``labels`` gives ``toxic`` (0 or 1) by ``key``; documents without a label, a
    key or a text take no part.  Only hashes of the texts are joined with the
    labels; the chosen texts are fetched afterwards.  Copies count once.  Without
    rows of both classes, all texts get the score of the one there is.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("text is not null")
    known = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows = store(texts.select("key", F.xxhash64("text").alias("hash")).join(known, "key"), "labelled-texts")
    found = rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("hash").alias("texts")).collect()
    sizes, distinct = {r.toxic: r.n for r in found}, {r.toxic: r.texts for r in found}
    if len(sizes) < 2:
        return ToxicityModel(slope=0.0, offset=50.0 if 1 in sizes else -50.0)
    share = F.when(F.col("toxic") == 1, min(1.0, sample / distinct[1])).otherwise(min(1.0, sample / distinct[0]))
    place = F.pmod("hash", F.lit(1_000_000))
    # One key for each chosen text: as many rows as the sample has, whatever the table's size.
    sampled = rows.where(place < share * 1_000_000).groupBy("toxic", "hash").agg(F.min("key").alias("key"))
    chosen = store(texts.withColumn("hash", F.xxhash64("text")).join(F.broadcast(sampled), ["key", "hash"])
                   .dropDuplicates(["toxic", "hash"]), "sampled-texts")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    scaling = place % SCALE_PART == 0
    learned = chosen.where(~scaling).select("toxic", words.alias("words"))
    both = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")
    found = learned.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(*both).toPandas()
    # A text counts once for each pair, and rare pairs say little of other texts.
    # Pairs are joined to one string, which Spark tells apart by hash; it compares structs one by one.
    neighbours = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    paired = (learned.select("toxic", F.explode(F.array_distinct(neighbours)).alias("pair"))
              .where("pair is not null").groupBy("pair").agg(*both)
              .where(F.col("toxic") + F.col("ordinary") >= PAIR_TEXTS)).toPandas()
    model = train(dict(zip(found["word"], zip(found["toxic"].tolist(), found["ordinary"].tolist()))),
                  dict(zip((tuple(pair.split(" ")) for pair in paired["pair"]), zip(paired["toxic"].tolist(), paired["ordinary"].tolist()))))
    held = chosen.where(scaling).select("toxic", difference(F.col("text"), model).alias("x")).collect()
    x, y = np.array([r.x for r in held]), np.array([r.toxic for r in held])
    if len(set(y.tolist())) == 2:
        # Each class weighs as much as it has rows among all that are labelled.
        weight = np.where(y == 1, sizes[1] / (y == 1).sum(), sizes[0] / (y == 0).sum())
        model.slope, model.offset = fit_scale(x, y, weight / weight.sum())
    return model


def fit_scale(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ``x`` to label ``y``, by Newton's method."""
    center, spread = x.mean(), x.std() + 1e-12
    points = np.stack([(x - center) / spread, np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ beta, -30, 30)))
        slope = points.T @ (weight * (p - y)) + 1e-4 * beta
        curve = (points * (weight * p * (1 - p))[:, None]).T @ points + 1e-4 * np.eye(2)
        beta -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0] / spread), float(beta[1] - beta[0] * center / spread)


def _scored(model: ToxicityModel, value: str, text: Column) -> Column:
    # Sent to each executor once; its size follows the bounded training sample.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(getattr(shared.value, value)).astype("float64")

    return scored(text.cast("string"))


def difference(text: Column, model: ToxicityModel) -> Column:
    """Length-normalised log-likelihood difference of each whole text."""
    return _scored(model, "difference", text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, 0 to 1; null counts as empty."""
    return _scored(model, "score", text)
