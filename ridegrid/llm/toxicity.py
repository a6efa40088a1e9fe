"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so words are labelled first: a word counts as toxic
if it, or its beginning, occurs in toxic documents far more often than chance
allows. The field then learns from lines of such labelled words how strongly each
sign speaks for toxicity and how toxic words follow one another. Forward-backward
passes give each word's probability in its context. A logistic model turns a
document's probabilities into one score.

The models are fitted in one task, on a bounded sample of labelled documents.
Scoring runs where the documents are read and shuffles nothing.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import slices, table

# Labelled documents of each class that the models are fitted on, at most.
SAMPLE_PER_CLASS = 1500
# Of these, the documents of each class whose lines the chain itself learns from,
# besides those that it needs to see every sign in this many documents.
CHAIN_PER_CLASS = 250
SIGN_DOCUMENTS = 5
TOXIC_FROM = 0.7
BEGINNINGS = range(4, 10)
LINE_WORDS = 64
# Known words that a worker remembers at most; past that it starts afresh.
KNOWN_WORDS = 1_000_000

SCORED = "score double, spans array<struct<start:int,end:int,probability:double>>"
_WORD = re.compile(r"[^\W_]+")


def lowered(text: str) -> str:
    """The text in lower case, each character in its old place (only one letter grows in lower case)."""
    return text.replace("\u0130", "i").lower()


def split_words(texts: list[str]) -> list[list[str]]:
    """Each text's words in lower case. A word is kept in memory once, however often it occurs."""
    one: dict[str, str] = {}
    return [[one.setdefault(m[0], m[0]) for m in _WORD.finditer(lowered(t or ""))] for t in texts]


def signs(word: str) -> list[str]:
    """What may mark a word as toxic: the word, and its beginnings (with a star)."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word))]


@dataclass
class Field:
    """Weights of the signs and the chain's potentials, relative to staying among harmless words."""

    weights: dict[str, float]
    bias: float = -4.0
    enter: float = -2.0
    leave: float = 0.0
    stay: float = 0.0
    document: list[float] = field(default_factory=lambda: [-2.0, 0.0, 0.0])

    def odds(self, word: str) -> float:
        return float(np.exp(self.bias + sum(self.weights.get(s, 0.0) for s in signs(word))))


def chain(odds: np.ndarray, first: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of "toxic" for each word of the sequences that start at ``first``.

    All sequences advance together, longest first, so a step is one array operation.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0) + 1), side="left")
    enter, leave, stay = np.exp([field.enter, field.leave, field.stay])
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    now = np.zeros(len(starts))
    for t, k in enumerate(active[:-1]):
        at = starts[:k] + t
        now = odds[at] * (enter + now[:k] * stay) / (1 + now[:k] * leave)
        forward[at] = now
    after = np.ones(len(starts))
    for t in range(len(active) - 3, -1, -1):
        k = active[t + 1]
        at = starts[:k] + t
        ahead = odds[at + 1] * after[:k]
        after[:k] = (leave + stay * ahead) / (1 + enter * ahead)
        backward[at] = after[:k]
    return forward, backward


def toxic_signs(documents: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Signs whose documents are toxic far more often than chance allows, among all signs tested.

    A sign must also follow as many different words. Otherwise any word of a text
    that was copied into many toxic documents would count.
    """
    inside: Counter[str] = Counter()
    number: dict[str, int] = {"": 0}
    places = []
    for words in (d for d, y in zip(documents, toxic, strict=True) if y):
        inside.update({s for w in set(words) for s in signs(w)})
        numbers = np.array([0, *(number.setdefault(w, len(number)) for w in words)])
        places.append(numbers[:-1] << 32 | numbers[1:])
    tested = len(inside)
    inside = Counter({s: n for s, n in inside.items() if n > 3})
    different = np.bincount(np.unique(np.concatenate(places)) & 0xFFFFFFFF, minlength=len(number)).tolist()
    follows: Counter[str] = Counter()
    for word, n in zip(number, different, strict=True):
        follows.update({s: n for s in signs(word) if s in inside})
    inside = Counter({s: min(n, follows[s]) for s, n in inside.items()})
    outside: Counter[str] = Counter()
    for words in (set(d) for d, y in zip(documents, toxic, strict=True) if not y):
        outside.update({s for w in words for s in signs(w) if s in inside})
    share = toxic.mean()
    found = set()
    for sign, a in inside.items():
        b = outside[sign]
        surprise = a * np.log(a / (a + b) / share) + (b * np.log(b / (a + b) / (1 - share)) if b else 0.0)
        if a / (a + b) > max(0.8, share) and surprise > np.log(100 * tested):
            found.add(sign)
    return found


def covering(documents: list[list[str]], toxic: np.ndarray, marks: set[str]) -> list[int]:
    """The first documents of each class, and later ones with signs that too few of those before them hold."""
    seen: Counter[str] = Counter()
    chosen = []
    for label in (0, 1):
        for n, i in enumerate(np.flatnonzero(toxic == label)):
            held = {s for w in set(documents[i]) for s in signs(w) if s in marks}
            if n < CHAIN_PER_CLASS or any(seen[s] < SIGN_DOCUMENTS for s in held):
                chosen.append(int(i))
                seen.update(held)
    return chosen


def fit_chain(documents: list[list[str]], marks: set[str], steps: int = 80, rate: float = 0.25) -> Field:
    """Fit the field to lines of labelled words by gradient ascent on their likelihood."""
    lines = [d[i : i + LINE_WORDS] for d in documents for i in range(0, len(d), LINE_WORDS)]
    first = np.cumsum([0, *map(len, lines)])
    number = {s: i for i, s in enumerate(sorted(marks))}
    words = [w for line in lines for w in line]
    of_word = {w: [number[s] for s in signs(w) if s in number] for w in set(words)}
    pairs = np.array([(i, s) for i, w in enumerate(words) for s in of_word[w]], dtype=np.int64).reshape(-1, 2)
    label = np.zeros(len(words))
    label[pairs[:, 0]] = 1
    # Every line starts as if a harmless word stood before it.
    start = np.zeros(len(words), dtype=bool)
    start[first[:-1][np.diff(first) > 0]] = True
    before = np.where(start, 0.0, np.roll(label, 1))
    seen = np.array([((1 - before) * label).sum(), (before * (1 - label)).sum(), (before * label).sum()])

    model = Field({})
    theta = np.concatenate([np.zeros(len(number)), [model.bias, model.enter, model.leave, model.stay]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, (model.bias, model.enter, model.leave, model.stay) = theta[:-4], theta[-4:]
        odds = np.exp(model.bias + np.bincount(pairs[:, 0], weights[pairs[:, 1]], minlength=len(words)))
        forward, backward = chain(odds, first, model)
        both = forward * backward
        miss = label - both / (1 + both)
        r, s = np.where(start, 0.0, np.roll(forward, 1)), odds * backward
        parts = np.stack([np.exp(model.enter) * s, r * np.exp(model.leave), r * np.exp(model.stay) * s])
        expected = (parts / (1 + parts.sum(axis=0))).sum(axis=1)
        gradient = np.concatenate([np.bincount(pairs[:, 1], miss[pairs[:, 0]], minlength=len(number)), [miss.sum()], seen - expected])
        gradient -= 0.1 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    model.bias, model.enter, model.leave, model.stay = theta[-4:].tolist()
    model.weights = {s: float(theta[i]) for s, i in number.items()}
    return model


class Scorer:
    def __init__(self, field: Field):
        self.field = field
        self.known: dict[str, float] = {}
        # Words without a sign, which are most, all have the same odds; a word with one begins like it.
        self.beginnings = {s[: BEGINNINGS.start] for s in field.weights}
        self.harmless = field.odds("")

    def odds(self, words: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            if word[: BEGINNINGS.start] in self.beginnings:
                self.known[word] = self.field.odds(word)
        return np.fromiter((self.known.get(w, self.harmless) for w in words), float, len(words))

    def probabilities(self, documents: Iterable[list[str]]) -> list[np.ndarray]:
        """Each word's probability of being toxic.

        Of the documents' words only the odds are kept, which take an eighth of their
        memory, so pass a generator where the words are not needed again.
        """
        odds = [self.odds(words) for words in documents]
        first = np.cumsum([0, *map(len, odds)])
        forward, backward = chain(np.concatenate(odds), first, self.field)
        both = forward * backward
        return np.split(both / (1 + both), first[1:-1])

    def evidence(self, probabilities: Iterable[np.ndarray]) -> np.ndarray:
        """What the document model sees: a constant, the strongest word and the expected number of toxic words."""
        return np.array([(1.0, p.max(initial=0.0), np.log1p(p[p > 0.1].sum())) for p in probabilities]).reshape(-1, 3)

    def scores(self, probabilities: Iterable[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(probabilities) @ np.array(self.field.document)))


def fit(texts: list[str], toxic: list[int], class_sizes: dict[int, int] | None = None) -> Field:
    """Fit both models. ``class_sizes`` gives the labels' true numbers where the sample has other shares."""
    documents = split_words(texts)
    label = np.array(toxic, dtype=float)
    if not 0 < label.sum() < len(label):
        share = (label.sum() + 1) / (len(label) + 2)
        return Field({}, document=[float(np.log(share / (1 - share))), 0.0, 0.0])
    marks = toxic_signs(documents, label)
    model = fit_chain([documents[i] for i in covering(documents, label, marks)], marks)
    scorer = Scorer(model)
    x = scorer.evidence(scorer.probabilities(documents))
    sizes = class_sizes or Counter(toxic)
    weight = np.where(label == 1, sizes[1] / label.sum(), sizes[0] / (1 - label).sum())
    weight *= len(label) / weight.sum()
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        beta = beta + np.linalg.solve(hessian, x.T @ (weight * (label - p)) - 0.1 * beta)
    model.document = beta.tolist()
    return model


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> Field:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic): of each class, ``sample_per_class`` at most.

    Rows without a label of 0 or 1 are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for y in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))
    sizes = {0: 1, 1: 1} | sizes

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches]).sort_values("doc_id", kind="stable")
        model = fit(rows["text"].fillna("").tolist(), rows["toxic"].astype(int).tolist(), sizes)
        yield pd.DataFrame({"model": [json.dumps(asdict(model))]})

    # Texts and words of the sample take hundreds of megabytes, which the driver would hold on to.
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic")
    models = rows.repartition(1).mapInPandas(fitted, "model string").collect()
    return Field(**json.loads(models[0]["model"])) if models else fit([], [], sizes)


def toxicity(text: Column, model: Field, spark: SparkSession) -> Column:
    """A struct column of ``SCORED``: the document's score and its toxic words with their places.

    Higher scores are likelier toxic. Null and empty texts have the score of a text
    without any sign of toxicity, and no spans.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SCORED)
    def score(column: pd.Series) -> pd.DataFrame:
        scorer, texts = Scorer(shared.value), column.fillna("").tolist()
        scores, spans = [], []
        for part in slices(texts, 8 << 20):
            found = scorer.probabilities(_WORD.findall(lowered(t)) for t in texts[part])
            scores += scorer.scores(found).tolist()
            for text, p in zip(texts[part], found, strict=True):
                toxic = p > 0.5
                places = [m.span() for m in _WORD.finditer(lowered(text))] if toxic.any() else []
                spans.append([{"start": places[i][0], "end": places[i][1], "probability": float(p[i])} for i in np.flatnonzero(toxic)])
        return pd.DataFrame({"score": scores, "spans": spans})

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a third of all, chosen by their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def trained_on(docs: DataFrame, labels: DataFrame) -> Field:
    return train(docs, labels.where(~is_held_out(F.col("doc_id"))))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below the limit, with all their columns."""
    found = toxicity(F.col("text"), trained_on(docs, labels), docs.sparkSession)
    return docs.where(found["score"] < TOXIC_FROM)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score and toxic spans."""
    docs = table(spark, folder, "documents")
    found = toxicity(F.col("text"), trained_on(docs, table(spark, folder, "labels")), spark)
    s = F.col("s")
    return docs.select("doc_id", found.alias("s")).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        s["score"].alias("score"),
        (s["score"] >= TOXIC_FROM).cast("int").alias("predicted"),
        s["spans"].alias("spans"),
    )
