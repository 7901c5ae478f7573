"""Toxicity scores from a string-kernel support vector machine.

Two words are alike if they share subsequences of three characters, weighted less
the wider these are spread.  So an insult stays close to its plain form when
characters are inserted into it or left between its letters.  A text is as toxic as
its most toxic words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteora.llm.parts import BATCH_BYTES, REMEMBERED, batches_of, training_sample

#: Labelled texts that a model is fitted on at most.
TRAINING_TEXTS = 3_000
#: Words whose kernel values represent any other word.
LANDMARKS = 300
#: Pull of the support vector machine towards small weights.
RIDGE = 1e-3
#: Fits, and the words of clean texts in the first one.
ROUNDS = 4
NEGATIVES = 4000
#: Weight of each character that a subsequence spans, and the widest span.
DECAY, SPAN = 0.6, 7
#: Letters put into known insults for training.
INSERTED = "xeoqa"
#: Longer words are scored in overlapping windows of this many characters.
WINDOW = 32
#: Letters set apart by spaces, which are read as one word.
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
REPEATED = re.compile(r"(.)\1{2,}")
#: Character classes: a-z and other letters in 34 classes, start and end of a word; 0 is padding.
CLASSES, START, END = 64, 62, 63


def _classes(words: list[str]) -> np.ndarray:
    """Character classes of words of at most ``WINDOW`` characters, between marks and padded with zeros."""
    points = np.frombuffer("".join(w.ljust(WINDOW, "\0") for w in words).encode("utf-32-le"), "<u4").reshape(-1, WINDOW)
    classes = np.where(points == 0, 0, np.where(points < 128, points & 31, 27 + points % 34)).astype(np.int32)
    ends = np.pad(classes, ((0, 0), (1, 1)))
    ends[:, 0] = START
    ends[np.arange(len(words)), (classes > 0).sum(axis=1) + 1] = END
    return ends


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, float]]:
    """Three-character subsequences of each word as numbers (0: none there), with their weight."""
    chars = np.pad(_classes(words), ((0, 0), (0, SPAN)))
    length = int((chars > 0).sum(axis=1).max(initial=1))
    first = chars[:, :length]
    for last in range(2, SPAN):
        for middle in range(1, last):
            a, b = chars[:, middle : middle + length], chars[:, last : last + length]
            yield np.where(b > 0, (first * CLASSES + a) * CLASSES + b, 0), DECAY ** (last + 1)


def _norms(words: list[str]) -> np.ndarray:
    total = sum((codes > 0).sum(axis=1) * weight**2 for codes, weight in subsequences(words))
    return np.sqrt(total) + 1e-3


def _features(words: list[str]) -> list[dict[int, float]]:
    """Sparse kernel feature vector of each word."""
    found: list[dict[int, float]] = [{} for _ in words]
    norms = _norms(words)
    for codes, weight in subsequences(words):
        for i, j in zip(*np.nonzero(codes)):
            u = int(codes[i, j])
            found[i][u] = found[i].get(u, 0.0) + weight / norms[i]
    return found


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel value of every word with every landmark."""
    own = _features(landmarks)
    keys = {u: k for k, u in enumerate(sorted({u for f in own for u in f}), 1)}
    table = np.zeros(CLASSES**3, dtype=np.int64)
    table[list(keys)] = list(keys.values())
    weights = np.zeros((len(keys) + 1, len(landmarks)), dtype=np.float32)
    for j, feature in enumerate(own):
        for u, value in feature.items():
            weights[keys[u], j] = value
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for codes, weight in subsequences(words):
        for column in table[codes].T:
            hit = np.flatnonzero(column)
            out[hit] += weight * weights[column[hit]]
    return out / _norms(words)[:, None]


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, with letters set apart by spaces also read as one word."""
    text = text.lower()
    words = set(text.split())
    words.update(m.replace(" ", "") for m in SPACED.findall(text))
    return words


def _windows(word: str) -> list[str]:
    """The letters of a word, runs of one letter cut to two, in windows."""
    word = REPEATED.sub(r"\1\1", "".join(filter(str.isalpha, word)))
    return [word[i : i + WINDOW] for i in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every subsequence in a word's margin, and of the two highest margins in a text's score."""

    weights: np.ndarray
    bias: float
    scale: tuple[float, float, float]

    def margins(self, words: list[str]) -> np.ndarray:
        """Distance of each word from the separating plane; the highest window counts."""
        windows = [_windows(w) for w in words]
        flat = [w for own in windows for w in own]
        total = np.zeros(len(flat))
        by_length = np.argsort([len(w) for w in flat], kind="stable")
        for start in range(0, len(flat), 10_000):
            places = by_length[start : start + 10_000]
            value, square = np.zeros(len(places)), np.zeros(len(places))
            for codes, weight in subsequences([flat[i] for i in places]):
                value += weight * self.weights[codes].sum(axis=1)
                square += weight**2 * np.count_nonzero(codes, axis=1)
            total[places] = value / (np.sqrt(square) + 1e-3)
        firsts = np.cumsum([0, *(len(own) for own in windows[:-1])]) if windows else []
        return np.maximum.reduceat(total, firsts) + self.bias if len(flat) else total

    def probability(self, best: np.ndarray) -> np.ndarray:
        """Score of texts from their two highest margins."""
        a, b, c = self.scale
        return 1 / (1 + np.exp(-np.clip(a * best[:, 0] + b * best[:, 1] + c, -30, 30)))


def _train_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    signed = x * y[:, None]
    weight = weight / weight.sum()
    step = 1 / (2 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + RIDGE)
    w = seen = np.zeros(x.shape[1])
    for i in range(rounds):
        loss = np.maximum(0, 1 - signed @ seen) * weight
        new = seen + step * (2 * signed.T @ loss - RIDGE * seen)
        seen, w = new + i / (i + 3) * (new - w), new
    return w[:-1], w[-1]


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - 1e-3 * w)
    return w


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit a model on labelled texts; repeated texts count once.

    The label of a text says that some word in it is toxic, not which.  Words
    that occur mostly in toxic texts are the positive examples, also with a letter
    put in.  Frequent words of clean texts are the negative ones; after each
    of ``ROUNDS`` fits, the words of each clean text with the highest margins join.  The Nyström map of the landmark words stands for
    the kernel; afterwards the plane is folded into one weight for each
    subsequence, which gives the same margins.
    """
    labels = dict(zip(texts, toxic))
    bags = [{w for word in words_of(t) for w in _windows(word) if w} for t in labels]
    label = np.array(list(labels.values()), dtype=float)
    clean, bad = (Counter(w for bag, y in zip(bags, label) if y == side for w in bag) for side in (0, 1))
    share = (label.sum() + 1) / (len(label) + 2)
    ratio = {w: n / (clean[w] + 0.5) * (1 - share) / share for w, n in bad.items()}
    least = max(2, 0.01 * label.sum())
    insults = sorted((w for w, r in ratio.items() if r > 4 and bad[w] >= least), key=lambda w: (-ratio[w], w))
    usual = [w for w, n in sorted(clean.items(), key=lambda x: (-x[1], x[0])) if ratio.get(w, 0) < 2]
    if not insults or not usual:
        return ToxicityModel(np.zeros(CLASSES**3, np.float32), 0.0, (0.0, 0.0, float(np.log(share / (1 - share)))))
    landmarks = insults[: LANDMARKS * 2 // 3] + usual[: LANDMARKS // 3]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    kept = values > 1e-3
    to_map = vectors[:, kept] / np.sqrt(values[kept])
    own = _features(landmarks)
    positive = {w: float(bad[w]) for w in insults}
    for word in insults[:LANDMARKS]:
        for i in range(1, len(word)):
            positive[(word[:i] + INSERTED[i % len(INSERTED)] + word[i:])[:WINDOW]] = 0.1 * bad[word] / len(word)
    negative = dict.fromkeys(usual[:NEGATIVES])
    for _ in range(ROUNDS):
        words = [*positive, *negative]
        y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        weight = np.array([*positive.values(), *(1.0 for w in negative)])
        weight[y > 0] /= weight[y > 0].sum()
        weight[y < 0] /= weight[y < 0].sum()
        plane, bias = _train_svm(kernel(words, landmarks) @ to_map, y, weight)
        weights = np.zeros(CLASSES**3, dtype=np.float32)
        for part, feature in zip(to_map @ plane, own):
            for u, value in feature.items():
                weights[u] += part * value
        model = ToxicityModel(weights, float(bias), (1.0, 0.0, 0.0))
        margin = dict(zip(known := list(set().union(*bags)), model.margins(known).tolist()))
        for bag, y in zip(bags, label):
            if not y:
                negative.update(dict.fromkeys(nlargest(2, bag.difference(insults), key=margin.get)))
    best = np.array([_two_best([margin[w] for w in bag]) for bag in bags])
    return ToxicityModel(weights, float(bias), tuple(_logistic(best, label).tolist()))


def _two_best(margins: list[float]) -> tuple[float, float]:
    """The two highest margins of a text; -1, a clean word's, where there are fewer."""
    top = sorted(margins, reverse=True)[:2] + [-1.0, -1.0]
    return max(top[0], -3.0), max(top[1], -3.0)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on ``TRAINING_TEXTS`` rows with label 0 or 1 at most, chosen by a hash of their id."""
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(id_col, F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    sample = training_sample(rows, TRAINING_TEXTS, id_col)
    return fit(sample["text"].to_pylist(), sample["toxic"].to_pylist())


#: Margins that this worker process remembers, by model.
_known: dict[tuple, dict[str, float]] = {}


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every whole text; null and empty texts score as texts without toxic words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        name = (hash(model.weights.tobytes()), model.bias)
        for keys, texts in batches_of(batches, BATCH_BYTES):
            margins = _known.get(name, {})
            if len(margins) > REMEMBERED:
                margins = dict(islice(margins.items(), REMEMBERED // 2))
            _known.clear()
            _known[name] = margins
            bags = [words_of(t or "") for t in texts]
            new = list(set().union(*bags).difference(margins))
            margins.update(zip(new, model.margins(new).tolist()))
            best = np.array([_two_best(list(map(margins.__getitem__, bag))) for bag in bags]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([keys, pa.array(model.probability(best))], [id_col, "score"])

    schema = T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
