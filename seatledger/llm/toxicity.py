"""Score texts for toxicity by weak supervision.

Many voters look at a text.  Lexicon voters fire when a word begins with a certain
stem, whatever white space or punctuation stands before it: some are common insults, the others are mined from labelled rows, where a
stem is taken if it occurs almost only in toxic ones, too often for chance.
Pattern voters fire on shouting, masked words and the like.

A generative label model then estimates how often each voter fires on toxic and on
clean texts, and how voters depend on each other beyond that, so that voters that always fire
together don't count twice.  The given labels are one more voter.  A linear
classifier over the voters' output is trained on the posterior labels and scores any text.

Training takes a bounded sample, ``most_rows`` labelled rows in hash order; the
classifier scores whole texts.  Without labelled rows the common insults decide.
Null and empty texts get the score of a text on which no voter fires.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.session import materialize

INSULTS = ("idiot", "moron", "stupid", "dumbass", "loser", "scum", "trash", "pathetic", "worthless", "disgusting",
           "clown", "bastard", "asshole", "bitch", "retard", "fuck")
PATTERNS = {
    "exclaims": r"!{3,}",
    "shouts": r"(?:\b[A-Z]{4,}\b\W+){3,}",
    "masks": r"\b[a-z]+[*#@]{2,}[a-z]*\b",
    "threatens": r"\b(?:kill|hurt|hate) (?:you|them|him|her)\b",
}


@dataclass(frozen=True)
class Classifier:
    """Stems and patterns with their weights; ``several`` counts for each doubling of voters that fire."""

    stems: Sequence[str]
    weights: Sequence[float]
    several: float
    bias: float


def in_word(character: str) -> bool:
    """True for letters, digits, combining marks and underscores: no word begins right after one."""
    return character == "_" or unicodedata.category(character)[0] in "LMN"


def beginnings(text: str, shortest: int, longest: int) -> set[str]:
    """All stems of these lengths on which a lexicon voter would fire."""
    line = " " + text.lower()
    words = {m[1] for m in re.finditer(rf"(?<!\w)(?=(\S{{{shortest},{longest}}}))", line) if not in_word(line[m.start() - 1])}
    return {word[:n] for word in words for n in range(shortest, len(word) + 1)}


class Voters:
    """Tells which stems and patterns fire on a text, by index."""

    def __init__(self, stems: Sequence[str], patterns: Sequence[tuple[int, str]]):
        import ahocorasick

        self.words = ahocorasick.Automaton()
        for i, stem in enumerate(stems):
            self.words.add_word(stem, (i, len(stem)))
        self.words.make_automaton()
        self.patterns = [(i, re.compile(p)) for i, p in patterns]

    def fired(self, text: str | None) -> list[int]:
        if not text:
            return []
        line = " " + text.lower()
        begun = {i for end, (i, size) in self.words.iter(line) if not in_word(line[end - size])}
        return sorted(begun | {i for i, p in self.patterns if p.search(text)})


def mine_stems(sample: DataFrame, shortest: int = 3, longest: int = 9, evidence: float = 12.0,
               most_clean: float = 0.1, most: int = 20_000) -> list[str]:
    """Word beginnings that mark toxic rows of ``sample`` (text, toxic): the shortest that does, of each.

    ``evidence`` is the least surprise, in nats, that a stem's rows are toxic if
    labels were dealt at random.
    """
    rate = sample.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return []

    @F.pandas_udf("array<string>")
    def stems(texts: pd.Series) -> pd.Series:
        return pd.Series([list(beginnings(t or "", shortest, longest)) for t in texts.array], dtype=object)

    counted = sample.select("toxic", F.explode(stems("text")).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
    marked = counted.filter((F.col("bad") * float(-np.log(rate)) >= evidence)
                            & (F.col("all") - F.col("bad") <= most_clean * F.col("bad")))
    chosen: set[str] = set()
    for stem, in marked.orderBy(F.length("stem"), "stem").select("stem").limit(most).collect():
        if not any(stem[:n] in chosen for n in range(shortest, len(stem))):
            chosen.add(stem)
    return sorted(chosen)


def posterior(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of each row being toxic, by a label model of its voters (0 or 1) and given label."""
    seen = np.column_stack((votes, labels)).astype(np.float64)
    belief = labels.astype(np.float64)
    for _ in range(rounds):
        toxic, clean = belief.sum(), (1 - belief).sum()
        on_toxic = (belief @ seen + 0.1) / (toxic + 1)
        on_clean = ((1 - belief) @ seen + 0.01) / (clean + 1)
        rest = seen - np.outer(belief, on_toxic) - np.outer(1 - belief, on_clean)
        spread = np.sqrt((rest * rest).sum(axis=0)) + 1e-9
        related = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, related.sum(axis=0))
        fires, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        odds = np.log((toxic + 1) / (clean + 1)) + seen @ (weight * (fires - silent)) + (weight * silent).sum()
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def features(votes: np.ndarray) -> np.ndarray:
    return np.column_stack((votes, np.log2(1 + votes.sum(axis=1)), np.ones(len(votes))))


def logistic(x: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by Newton's method; the last column is the bias."""
    weights, keep = np.zeros(x.shape[1]), np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-6))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - p) - keep @ weights
        weights = weights + np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + keep, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Classifier:
    """Train on the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1."""
    chosen = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "toxic").limit(most_rows)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic"))
    stems = sorted({*INSULTS, *mine_stems(sample)})
    fired = _fired(F.col("text"), stems, list(enumerate(PATTERNS.values(), len(stems))))
    rows = sample.select("toxic", fired.alias("fired")).toPandas()
    # Sums of floats depend on order: sort, so that training again gives the same weights.
    rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (rows["toxic"][i], list(rows["fired"][i])))]
    votes = np.zeros((len(rows), len(stems) + len(PATTERNS)), dtype=np.float32)
    for row, which in zip(votes, rows["fired"]):
        row[np.asarray(which, dtype=np.int64)] = 1
    if rows["toxic"].nunique() < 2:
        return Classifier(stems, [4.0] * len(stems) + [0.0] * len(PATTERNS), 0.0, -2.0)
    weights = logistic(features(votes), posterior(votes, rows["toxic"].to_numpy()))
    # A common insult that the sample never shows keeps a weight of its own.
    unseen = votes.sum(axis=0) == 0
    weights[:-2][unseen] = np.where(np.arange(len(unseen))[unseen] < len(stems), 1 - weights[-1] - weights[-2], 0)
    return Classifier(stems, weights[:-2].tolist(), float(weights[-2]), float(weights[-1]))


def _fired(text: Column, stems: Sequence[str], patterns: Sequence[tuple[int, str]]) -> Column:
    @F.pandas_udf("array<int>")
    def fired(texts: pd.Series) -> pd.Series:
        voters = Voters(stems, patterns)
        return pd.Series([voters.fired(t) for t in texts.array], dtype=object)

    return fired(text)


def score(text: Column, model: Classifier) -> Column:
    """Probability that the text is toxic; a pattern without weight still counts for ``several``."""
    patterns = list(enumerate(PATTERNS.values(), len(model.stems)))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        voters, weights = Voters(model.stems, patterns), np.array(model.weights)
        odds = [model.bias + (weights[w].sum() + model.several * np.log2(1 + len(w)) if w else 0.0)
                for w in map(voters.fired, texts.array)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, dtype=np.float64), -30, 30))))

    return scored(F.coalesce(text, F.lit("")))
