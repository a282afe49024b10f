"""Toxicity of texts, from the passages whose words speak for it most strongly.

Each word has a score: the log-odds of toxic against clean documents, with a
Dirichlet prior from how common the word is in the whole corpus, less a
constant, so that ordinary text loses score.  One linear scan then finds every
maximal-scoring segment of a text.  Extreme-value statistics say how high the
best segments of ordinary text of that length reach; what exceeds that level,
summed over a text's segments, is its evidence, and a logistic curve turns
evidence into a probability.

Words change their endings, and rare forms may never occur in labelled rows,
so a word that is not known itself has the score of its first letters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.batches import keep, map_batches

# Labelled rows used for learning; more are left out, in the order of a hash of their id.
MOST_LABELLED = 50_000
STEM_LETTERS = 5
FEWEST_DOCUMENTS = 8
# Weight of the corpus-wide prior, in documents.
PRIOR_DOCUMENTS = 100.0
# A word's odds count from this many standard errors on.
SURE = 4.0
# Words must be so many times likelier in toxic texts; weaker hints add up in texts that repeat one word.
LEAST_RATIO = 20.0
# What each word costs a segment: two insults more than about a dozen words apart are two passages.
COST = 0.3
# Words without a score that a task remembers, so that it looks at few others.
MOST_PLAIN = 300_000
HELD_OUT = 2
THRESHOLD = 0.3

letters = re.compile(r"[^\W\d_]+").findall


def features(chunk: str) -> tuple[str, ...]:
    """The words of a piece of text without spaces, and their stems, marked by a star."""
    words = letters(chunk.lower())
    return (*words, *[w[:STEM_LETTERS] + "*" for w in words if len(w) > STEM_LETTERS])


class PlainWords:
    """Remembers the words for which ``known`` finds nothing; most words of most texts are such."""

    def __init__(self, known: Callable[[str], object]) -> None:
        self.known, self.words = known, set()

    def others(self, words: list[str]) -> set[str]:
        """The distinct ones among ``words`` for which it finds something."""
        new = set(words) - self.words
        found = {w for w in new if self.known(w)}
        if len(self.words) < MOST_PLAIN:
            self.words |= new - found
        return found


def is_held_out(doc_id) -> F.Column:
    """Whether a document's labels are kept for testing; the learning never reads them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic (0 or 1) of at most MOST_LABELLED labelled documents that are not held out."""
    known = (labels.where(labels["toxic"].isNotNull() & labels["doc_id"].isNotNull() & ~is_held_out(labels["doc_id"]))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def document_counts(texts: DataFrame, only: set[str] | None = None) -> DataFrame:
    """feature, toxic, n: in how many texts each feature occurs, by label.

    With ``only``, other features are left out.  The empty feature counts texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(only)

    def make():
        wanted = shared.value

        @lru_cache(50_000)
        def known(chunk: str) -> tuple[str, ...]:
            return tuple(f for f in features(chunk) if wanted is None or f in wanted)

        plain = PlainWords(known)

        def count(frame: pd.DataFrame) -> pd.DataFrame:
            counts: Counter = Counter()
            # Copies are split into words once.
            for (text, toxic), copies in Counter(zip(frame["text"], frame["toxic"])).items():
                for feature in {"", *chain.from_iterable(map(known, plain.others((text or "").split())))}:
                    counts[feature, toxic] += copies
            return pd.DataFrame([(f, t, n) for (f, t), n in counts.items()], columns=["feature", "toxic", "n"])

        return count

    return map_batches(texts, make, "feature string, toxic int, n bigint").groupBy("feature", "toxic").agg(F.sum("n").alias("n"))


def word_odds(docs: DataFrame, sample: DataFrame) -> dict[str, float]:
    """Log-odds of the words and stems that speak for toxic texts."""
    by_label = keep(document_counts(sample).groupBy("feature")
                .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                     F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean")))
    texts = by_label.where("feature = ''").first()
    if not texts or not texts["toxic"] or not texts["clean"]:
        return {}
    totals = {1: texts["toxic"], 0: texts["clean"]}
    ratio = F.col("toxic") / totals[1] / ((F.col("clean") + 0.5) / totals[0])
    # The labelled sample has a bounded number of texts, and so has what many of them share.
    found = {r["feature"]: (r["toxic"], r["clean"]) for r in by_label
             .where((F.col("feature") != "") & (F.col("toxic") >= FEWEST_DOCUMENTS) & (ratio > LEAST_RATIO)).collect()}
    corpus = {r["feature"]: r["n"] for r in
              document_counts(docs.select("text", F.lit(0).alias("toxic")), set(found)).collect()}
    odds = {}
    for feature, (toxic, clean) in found.items():
        # The prior expects the feature as often in either class as in the whole corpus.
        prior = PRIOR_DOCUMENTS * corpus.get(feature, 0) / corpus[""]
        log = [math.log((n + prior) / (max(totals[label] - n, 0) + PRIOR_DOCUMENTS - prior + 0.5))
               for label, n in ((1, toxic), (0, clean))]
        error = math.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
        if log[0] - log[1] > SURE * error:
            odds[feature] = log[0] - log[1]
    return odds


def segments(values: list[float], positions: list[int], cost: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments (score, first, last) of a sequence, in one linear scan.

    ``values`` are the positive scores, at ``positions``; every other place
    counts ``-cost``.
    """
    # Sums before and after, first and last place, and the last earlier segment with a smaller sum before it.
    found: list[tuple[float, float, int, int, int]] = []
    total, place = 0.0, -1
    for value, position in zip(values, positions):
        total -= cost * (position - place - 1)
        place = position
        left, start = total, position
        total += value
        j = len(found) - 1
        while j >= 0 and found[j][0] >= left:
            j = found[j][4]
        # Join earlier segments as long as that gives a higher score than either part.
        while j >= 0 and found[j][1] < total:
            left, _, start, _, before = found[j]
            del found[j:]
            j = before
        found.append((left, total, start, position, j))
    return [(right - left, first, last) for left, right, first, last, _ in found]


def evidence(excess: Iterable[float]) -> float:
    return math.log1p(sum(excess))


class Scorer:
    """Scores texts with learnt word odds; ``scale`` and ``rate`` describe ordinary text, ``curve`` calibrates."""

    def __init__(self, odds: dict[str, float], rate: float, curve: tuple[float, float] = (0.0, 0.0)) -> None:
        self.odds, self.rate, self.curve = odds, rate, curve
        self.known = lru_cache(100_000)(self.chunk)
        self.plain = PlainWords(lambda chunk: self.known(chunk) > COST)

    def chunk(self, chunk: str) -> float:
        """Best score of the words in a piece of text without spaces, 0 if none speaks for toxicity."""
        odds = self.odds
        return max([odds.get(w, odds.get(w[:STEM_LETTERS] + "*", 0.0)) for w in letters(chunk.lower())], default=0.0)

    def scoring(self, text: str | None) -> tuple[int, list[int], list[float]]:
        """How many words a text has, and the places and scores of those that can start a passage."""
        words = (text or "").split()
        found = {word: self.known(word) for word in self.plain.others(words)}
        places = [i for i, word in enumerate(words) if word in found] if found else []
        return len(words), places, [found[words[i]] for i in places]

    def level(self, words: int) -> float:
        """What the best segment of so many ordinary words is likely to reach."""
        return math.log(max(self.rate * words, 1e-9))

    def passages(self, text: str | None) -> list[tuple[float, int, int]]:
        """(excess, first, last word) of each passage that ordinary text of that length would hardly hold.

        The best segment of n ordinary words exceeds s with probability
        1 - exp(-rate * n * exp(-s)), as scores are natural log-odds.
        """
        words, places, scores = self.scoring(text)
        level = self.level(words)
        found = segments([s - COST for s in scores], places, COST)
        return [(s - level, a, b) for s, a, b in found if s > level]

    def score(self, passages: list[tuple[float, int, int]]) -> float:
        """The probability that a text with these passages is toxic."""
        a, b = self.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * evidence(p[0] for p in passages)))))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a small ridge."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def learn(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Learn word odds, the level of ordinary text and the probability curve."""
    sample = keep(labelled_sample(docs, labels))
    odds = word_odds(docs, sample)

    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def make():
        own = Scorer(shared.value, 1.0)

        def measure(frame: pd.DataFrame) -> pd.DataFrame:
            found = [own.scoring(t) for t in frame["text"]]
            return pd.DataFrame({
                "toxic": frame["toxic"], "words": [words for words, _, _ in found],
                "weight": [sum(map(math.exp, scores)) for _, _, scores in found],
                "segments": [[s for s, _, _ in segments([s - COST for s in scores], places, COST)] for _, places, scores in found]})

        return measure

    rows = map_batches(sample, make, "toxic int, words bigint, weight double, segments array<double>").toPandas()
    # How often, per word, clean text starts a scoring segment, weighted by its score.
    clean = rows[rows["toxic"] == 0]
    rate = (clean["weight"].sum() + 1) / max(clean["words"].sum(), 1)
    if rows["toxic"].nunique() < 2:
        return Scorer(odds, rate, (-5.0 if not rows["toxic"].sum() else 5.0, 0.0))
    levels = map(Scorer(odds, rate).level, rows["words"])
    found = [evidence(s - level for s in own if s > level) for own, level in zip(rows["segments"], levels)]
    return Scorer(odds, rate, logistic(np.array(found), rows["toxic"].to_numpy(float)))


def toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and passages, the word spans that speak for it.

    Null and empty texts have the score of a text without evidence.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((scorer.odds, scorer.rate, scorer.curve))

    def make():
        own = Scorer(*shared.value)

        def score(frame: pd.DataFrame) -> pd.DataFrame:
            found = [own.passages(t) for t in frame["text"]]
            return pd.DataFrame({"doc_id": frame["doc_id"], "score": [own.score(p) for p in found], "passages": [
                [{"first_word": a, "last_word": b, "excess": s} for s, a, b in passages] for passages in found]})

        return score

    return map_batches(docs.select("doc_id", "text"), make,
                       f"doc_id {kind}, score double, passages array<struct<first_word:int,last_word:int,excess:double>>")


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` (doc_id, toxic) and score every row of ``docs``."""
    return toxicity(docs, learn(docs, labels))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score is below the threshold, with all their columns."""
    scorer = learn(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast((scorer.odds, scorer.rate, scorer.curve))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Scorer(*shared.value)
        for texts in batches:
            yield pd.Series([own.score(own.passages(t)) for t in texts], dtype="float64")

    return docs.where(score(docs["text"]) < THRESHOLD)
