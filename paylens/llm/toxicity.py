"""Toxicity scores from a subsequence string-kernel support vector machine.

The kernel compares two words by the letter triples they share, in order but not
necessarily adjacent: a triple counts less the more letters it skips.  An insult with
letters inserted or doubled therefore stays close to the plain one.  Nyström landmarks
give every word a short feature vector, on which a linear machine with squared hinge loss
is trained.  Because the kernel is an inner product over triples, the trained sum over
landmarks folds into one weight per triple; scoring a word then costs the same however
many landmarks there are.

Labels mark whole texts, so training alternates: each toxic text names the word that
scores highest as its witness, and clean words that score high join the negatives.  Words
far more frequent in toxic than in clean texts count as toxic, also where a clean text has one.  A
text's score is its highest word score, calibrated on texts kept out of the training.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.tables import read_table

REACH = 5  # letters from the first to the last of a triple
DECAY = 0.6  # weight of a triple for each letter it skips
PIECE = 16  # longer words are scored in overlapping pieces
CODES = 64
START, END = "\x02", "\x03"
NOT_LETTERS = re.compile(r"[\W\d_]+")
SPELLED_OUT = re.compile(r"(?<!\S)\w(?:\s\w){2,}(?!\S)")
CACHED_WORDS, CACHED_CHARS = 300_000, 64  # words remembered while scoring, and the longest of them
CLEARLY = 20  # times as frequent in toxic as in clean texts: a word that tells them apart


def _code_table() -> np.ndarray:
    """Code of each character below 1024: 1 to 26 for a to z, then both word ends, then the
    other letters; higher characters are folded in by remainder."""
    c = np.arange(1024)
    out = 29 + c % 35
    out[:128] = 0
    out[97:123] = np.arange(1, 27)
    out[2], out[3] = 27, 28
    return out


CODE = _code_table()


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, letters only; single letters written apart are joined."""
    low = text.lower()
    found = set(low.split())
    found.update(m[0] for m in SPELLED_OUT.finditer(low))
    return found


def pieces(word: str) -> list[str]:
    word = START + NOT_LETTERS.sub("", word) + END
    if len(word) <= PIECE + 2:
        return [word]
    return [word[i : i + PIECE + 2] for i in range(0, len(word) - PIECE // 2, PIECE // 2)]


class Words:
    """Words as rows of letter codes, shortest first, ready to be compared or scored."""

    def __init__(self, words: list[str]) -> None:
        own = [pieces(w) for w in words]
        flat = [p for ps in own for p in ps]
        points = np.array(flat, dtype=f"U{PIECE + 2}").view(np.uint32).reshape(len(flat), PIECE + 2)
        codes = CODE[points % 1024].astype(np.int32)
        size = (codes > 0).sum(1)
        self.order = np.argsort(size, kind="stable")
        self.size = size[self.order]
        self.columns = np.ascontiguousarray(codes[self.order].T)
        self.starts = np.cumsum([0, *map(len, own)])[:-1]

    def triples(self) -> Iterator[tuple[int, np.ndarray, float]]:
        """For every choice of three places: the first row that is long enough, the triple's
        number in that row and all after it, and the weight of the gaps."""
        for k in range(2, PIECE + 2):
            first = int(np.searchsorted(self.size, k, "right"))
            if first == len(self.size):
                return
            c = self.columns[:, first:]
            for i in range(max(0, k - REACH + 1), k - 1):
                ends = c[i] * (CODES * CODES) + c[k]
                for j in range(i + 1, k):
                    yield first, ends + c[j] * CODES, DECAY ** (k - i - 2)

    def apply(self, weights: np.ndarray) -> np.ndarray:
        """Sum of one weight, or row of weights, per triple, for each piece of each word."""
        out = np.zeros((len(self.size), *weights.shape[1:]), np.float32)
        for first, number, w in self.triples():
            out[first:] += np.float32(w) * weights[number]
        scaled = np.empty_like(out)
        scaled[self.order] = (out.T / NORM[self.size]).T
        return scaled

    def best(self, weights: np.ndarray) -> np.ndarray:
        """Highest sum among the pieces of each word."""
        return np.maximum.reduceat(self.apply(weights), self.starts) if len(self.starts) else np.zeros(0, np.float32)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Weights, one per triple, of ``sum(coefficient * kernel(., word))`` over these
        words, each of one piece."""
        weights = np.zeros(CODES**3, np.float32)
        scaled = coefficients[self.order] / NORM[self.size]
        for first, number, w in self.triples():
            np.add.at(weights, number, (w * scaled[first:]).astype(np.float32))
        return weights

    def against(self, marks: Words) -> np.ndarray:
        """Kernel of each piece with each of ``marks``."""
        used = np.unique(np.concatenate([number for _, number, _ in marks.triples()]))
        place = np.zeros(CODES**3, np.int32)
        place[used] = np.arange(1, len(used) + 1)
        columns = np.zeros((len(used) + 1, len(marks.size)), np.float32)
        for first, number, w in marks.triples():
            np.add.at(columns, (place[number], marks.order[first:]), (w / NORM[marks.size[first:]]).astype(np.float32))
        out = np.zeros((len(self.size), len(marks.size)), np.float32)
        for first, number, w in self.triples():
            out[first:] += np.float32(w) * columns[place[number]]
        scaled = np.empty_like(out)
        scaled[self.order] = out / NORM[self.size][:, None]
        return scaled


def _norms() -> np.ndarray:
    """Length of the triple vector of a word of each size, all triples taken as different."""
    gaps = [[DECAY ** (2 * (k - i - 2)) * (k - i - 1) for i in range(max(0, k - REACH + 1), k - 1)] for k in range(PIECE + 2)]
    return np.sqrt(np.maximum(1.0, np.cumsum([0.0, *map(sum, gaps)]))).astype(np.float32)


NORM = _norms()


@dataclass
class ToxicityModel:
    """Triple weights with bias, and the calibration of a text's highest word score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        return Words(words).best(self.weights) + self.bias

    def probability(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.offset, -500, 500)))


def _machine(z: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(z.shape[1])
    inside = np.ones(len(y), bool)
    for _ in range(30):
        square, mixed = ridge * np.eye(z.shape[1]), np.zeros(z.shape[1])
        for at in range(0, len(y), 4096):
            a = z[at : at + 4096].astype(float)
            weight = (cost * inside)[at : at + 4096]
            square += a.T @ (a * weight[:, None])
            mixed += a.T @ (weight * y[at : at + 4096])
        w = np.linalg.solve(square, mixed)
        now = y * (z @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


def _variants(words: list[str], rng: random.Random) -> list[str]:
    """The words, then each with a letter inserted, then each with a letter doubled."""
    inserted, doubled = [], []
    for w in words:
        at = rng.randrange(1, max(2, len(w)))
        inserted.append(w[:at] + rng.choice("abcdefghijklmnopqrstuvwxyz") + w[at:])
        doubled.append(w[:at] + w[at - 1 : at] + w[at:])
    return words + inserted + doubled


def train(texts: Iterable[str], labels: Iterable[int], landmarks: int = 256, rounds: int = 3) -> ToxicityModel:
    """Fits on labelled texts in memory; the caller bounds their number.  Without texts of
    both labels every text scores 0."""
    rng = random.Random(7)
    number: dict[str, int] = {}  # of each word; texts keep only numbers
    toxic: list[np.ndarray] = []
    clean: list[np.ndarray] = []
    for text, label in zip(texts, labels):
        words = {w if w.isalpha() else NOT_LETTERS.sub("", w) for w in words_of(text)} - {""}
        bag = np.array(sorted(number.setdefault(w, len(number)) for w in sorted(words)), np.int32)
        if len(bag) or not label:
            (toxic if label else clean).append(bag)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(CODES**3, np.float32), -1.0, 1.0, -50.0)
    names = list(number)
    everything = Words(names)
    in_toxic, in_clean = (np.bincount(np.concatenate(bags), minlength=len(names)) for bags in (toxic, clean))
    score = np.log((in_toxic + 0.5) / (len(toxic) + 1)) - np.log((in_clean + 0.5) / (len(clean) + 1))
    often = max(3, 40 * len(toxic) / len(clean))  # then the clean texts would show a harmless word too
    # Wrong labels and quotations put insults into a few clean texts; what counts is the share.
    telling = (in_clean == 0) | (in_toxic >= often + CLEARLY * in_clean * len(toxic) / len(clean))
    typical = _typical(toxic, (in_toxic >= often) & telling)
    least = 100.0 if len(typical) else -np.inf
    score[typical] = 100.0 + in_toxic[typical]
    harmless = np.flatnonzero(~telling)
    common = harmless[np.argsort(-in_clean[harmless], kind="stable")[:2000]]
    hard = set(common.tolist()) | set(rng.sample(harmless.tolist(), min(len(harmless), 8000)))
    for _ in range(rounds):
        witness = np.zeros(len(names), np.int64)
        witness[typical] = in_toxic[typical]
        for b in toxic:
            w = b[np.argmax(score[b])]
            witness[w] += score[w] > least  # else the label may be wrong
        if not witness.any():
            witness[np.argmax(np.where(in_toxic > 0, score, -np.inf))] = 1
        ranked = np.flatnonzero(witness)
        ranked = ranked[np.lexsort((ranked, -witness[ranked], ~telling[ranked]))]
        positive = [w for w in ranked.tolist() if telling[w]][:4000] or ranked[:1].tolist()
        negative = sorted(hard - set(positive))
        chosen = positive[: landmarks * 2 // 3]
        chosen += rng.sample(negative, min(len(negative), landmarks - len(chosen)))
        spelt = lambda numbers: [names[w] for w in numbers]
        model = _fit(spelt(positive), spelt(negative), spelt(chosen), witness[positive], rng)
        score, least = everything.best(model.weights) + model.bias, 0.0
        hard.update(harmless[np.argsort(-score[harmless], kind="stable")[:3000]].tolist())
    best = lambda bags: [float(score[b].max()) if len(b) else model.bias for b in bags]
    return _calibrated(model, best(toxic), best(clean))


def _typical(toxic: list[np.ndarray], among: np.ndarray) -> np.ndarray:
    """Those words that occur in unlike texts: together the texts must hold several times
    the words of one, which copies of a text do not."""
    around: dict[int, set[int]] = {}
    sizes: dict[int, list[int]] = {}
    for b in toxic:
        for w in b[among[b]].tolist():
            around.setdefault(w, set()).update(b.tolist())
            sizes.setdefault(w, []).append(len(b))
    return np.array(sorted(w for w, n in sizes.items() if len(around[w]) * len(n) > 4 * sum(n)), np.int64)


def _fit(positive: list[str], negative: list[str], chosen: list[str], seen: np.ndarray, rng: random.Random) -> ToxicityModel:
    rows = Words([w[:PIECE] for w in _variants(positive, rng) + negative])
    marks = Words([w[:PIECE] for w in chosen])
    values, vectors = np.linalg.eigh(marks.against(marks).astype(float))
    keep = values > 1e-4 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    z = rows.against(marks) @ whiten.astype(np.float32)
    z = np.hstack([z, np.ones((len(z), 1), np.float32)])
    y = np.repeat([1.0, -1.0], [3 * len(positive), len(negative)])
    w = _machine(z, y, np.concatenate([np.tile(1 + np.log1p(seen), 3), np.ones(len(negative))]))
    return ToxicityModel(marks.fold(whiten @ w[:-1]), float(w[-1]))


def _calibrated(model: ToxicityModel, toxic: list[float], clean: list[float]) -> ToxicityModel:
    """Logistic curve over highest word scores; a clean text weighs as if nine in ten were."""
    x = np.array(toxic + clean)
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    cost = np.repeat([0.1 / len(toxic), 0.9 / len(clean)], [len(toxic), len(clean)])
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (cost * p * (1 - p))[:, None]) + 1e-5 * np.eye(2), a.T @ (cost * (y - p)) - 1e-5 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.offset = float(w[0]), float(w[1])
    return model


def held_out() -> F.Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 2500, sample_chars: int = 10_000) -> ToxicityModel:
    """Trains on at most ``sample_rows`` toxic documents and four times as many clean ones, drawn
    by a hash of their id from those not held out; longer texts than ``sample_chars`` are left to
    scoring.  Documents without a text or label are not drawn; of
    rows with the same id one is learned from."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = None
    for y in (0, 1):
        part = known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows * (1 if y else 4))
        drawn = part if drawn is None else drawn.unionByName(part)
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= sample_chars)
        .join(F.broadcast(drawn), "doc_id")  # at most five times sample_rows ids
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .toPandas()
        .sort_values(["doc_id", "toxic"])
    )
    return train(rows["text"], rows["toxic"])


class TextScorer:
    """Scores columns of texts, each distinct word once while it is remembered."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.known = model, {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        known = self.known
        for at in range(0, len(texts), 256):
            if len(known) > CACHED_WORDS:
                known.clear()
            bags = [words_of(t.as_py() or "") for t in texts[at : at + 256]]
            new = list(set().union(*bags).difference(known))
            if new:
                known.update(zip(new, self.model.word_scores(new).tolist()))
            best = [max(map(known.__getitem__, bag), default=self.model.bias) for bag in bags]
            out[at : at + 256] = self.model.probability(np.array(best))
            for w in new:
                if len(w) > CACHED_CHARS:
                    del known[w]
        return out


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, over its whole text.  Null and empty
    texts score as texts without a word; further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(model)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scorer(b.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the held-out fifth marked for evaluation."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = score(docs, fit(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"])))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(model)
        for b in batches:
            yield b.filter(pa.array(scorer(b.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)
