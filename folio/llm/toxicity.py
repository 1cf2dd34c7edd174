"""Toxicity of texts by a string-kernel support vector machine.

Insults are single words, spelled in many ways: inflected, with letters
inserted, or with gaps. Words are compared by the subsequences of three
letters that they share, where each letter skipped inside a subsequence lowers
its weight. A sample of landmark words (Nyström's method) turns that kernel
into a short feature vector, on which a linear support vector machine is
trained. How toxic a text is depends on the number and the share of insults
among its words: harmless texts also hold a word like an insult now and then.

Labels mark whole texts, not words. So the first examples are the words that
mark toxic texts beyond chance. Each round of training adds words of toxic
texts that score high and occur in no clean one, and, on the other side, words
of clean texts that score too high.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS_A_CLASS = 3000
LANDMARKS = 160
ALIKE = 0.6
ROUNDS = 4
GAP_WEIGHT = 0.6
LETTERS = 24
#: Added to the insults and to the words of a text, so that short texts and those without any have a share too.
LEAST_INSULT, FEW_WORDS = 0.1, 10
CACHED_WORDS = 1 << 19
BATCH_CHARS = 1 << 21
SEED = 7

#: Places of the second and third letter of a subsequence after its first.
_SHAPES = [(a, b) for b in range(2, 6) for a in range(1, b)]
_NOT_LETTER = re.compile(r"[\W_]+")
_SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def words_of(text: str) -> set[str]:
    """Distinct words in lower case; letters set apart by blanks make one word too."""
    text = text.lower()
    return {*text.split(), *(_NOT_LETTER.sub("", m[0]) for m in _SPACED.finditer(text))}


def _codes(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of words, 0 behind the end, and the word each row is of.

    A word starts with a mark, and a long one takes several overlapping rows,
    of which only the first has that mark.
    """
    rows, owner = [], []
    for n, word in enumerate(words):
        word = _NOT_LETTER.sub("", word)
        for start in range(0, max(1, len(word) - LETTERS // 2), LETTERS // 2):
            rows.append(word[start:start + LETTERS - 1])
            owner.append(n)
    points = np.array(rows or [""], f"<U{LETTERS - 1}").view("<u4").reshape(-1, LETTERS - 1)
    points = np.where(points == 0, 0, np.where((points > 96) & (points < 123), points - 96, 27 + points % 36))
    codes = np.zeros((len(points), LETTERS + 5), np.int32)
    owner = np.array(owner, np.int64)
    codes[:len(owner), 0], codes[:, 1:LETTERS] = np.where(np.diff(owner, prepend=-1) > 0, 63, 0), points
    return codes[:len(rows)], owner


def _subsequences(codes: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Number and weight of every subsequence, one shape after another.

    Weights are scaled so that a word's own kernel value is about 1.
    """
    length = (codes > 0).sum(axis=1)
    scale = sum(GAP_WEIGHT ** (2 * (b - 2)) * np.maximum(0, length - b) for _, b in _SHAPES)
    scale = 1 / np.sqrt(np.maximum(scale, 4))
    first = codes[:, :LETTERS]
    for a, b in _SHAPES:
        third = codes[:, b:LETTERS + b]
        weight = np.where((third > 0) & (first > 0), np.float32(GAP_WEIGHT ** (b - 2)), np.float32(0)) * scale[:, None].astype(np.float32)
        yield (first << 12) + (codes[:, a:LETTERS + a] << 6) + third, weight


def _kernel(codes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 18, np.int32)
    pairs = list(_subsequences(landmarks))
    present = np.unique(np.concatenate([n[w > 0] for n, w in pairs]))
    table[present] = np.arange(1, len(present) + 1)
    features = np.zeros((len(present) + 1, len(landmarks)), np.float32)
    rows = np.broadcast_to(np.arange(len(landmarks))[:, None], pairs[0][0].shape)
    for numbers, weights in pairs:
        np.add.at(features, (table[numbers], rows), weights)
    features[0] = 0
    result = np.zeros((len(codes), len(landmarks)), np.float32)
    for numbers, weights in _subsequences(codes):
        known = table[numbers]
        for place in range(LETTERS):
            hit = np.flatnonzero(known[:, place])
            result[hit] += features[known[hit, place]] * weights[hit, place, None]
    return result


@dataclass
class ToxicityModel:
    """Weight of every subsequence, and how the features of a text's words become a score."""

    weights: np.ndarray
    bias: float
    #: For the features that ``text_features`` gives, and a constant.
    scale: tuple[float, ...] = (0.0, 0.0, 0.0)

    def margins(self, words: list[str]) -> np.ndarray:
        """Distance of each word from the border; insults lie above 0."""
        codes, owner = _codes(words)
        rows = np.full(len(codes), self.bias)
        for numbers, weights in _subsequences(codes):
            rows += (self.weights[numbers] * weights).sum(axis=1)
        worst = np.full(len(words), -np.inf)
        np.maximum.at(worst, owner, rows)
        return worst

    def score(self, features: np.ndarray) -> np.ndarray:
        return _chance(np.reshape(features, (-1, 2)) @ np.array(self.scale[:2]) + self.scale[2])


def _chance(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def text_features(margins: Sequence[float]) -> tuple[float, float]:
    """How many insults a text has, and their share, from the margins of its distinct words."""
    # Beyond half the margin of the examples, a word counts as one insult.
    insults = LEAST_INSULT + sum(min(1.0, 2 * m) for m in margins if m > 0)
    return math.log(insults), math.log(insults / (len(margins) + FEW_WORDS))


def _support_vectors(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    found = np.zeros(features.shape[1])
    for _ in range(30):
        inside = labels * (features @ found) < 1
        weighted = features[inside] * weights[inside, None]
        new = np.linalg.solve(weighted.T @ features[inside] + 0.01 * len(labels) ** 0.5 * np.eye(len(found)),
                              weighted.T @ labels[inside])
        if np.allclose(new, found, atol=1e-6):
            break
        found = new
    return found


def _misspelled(words: list[str], random: np.random.Generator) -> list[str]:
    """The words, each with one letter inserted."""
    result = []
    for word in words:
        place = int(random.integers(1, max(2, len(word))))
        result.append(word[:place] + chr(97 + int(random.integers(26))) + word[place:])
    return result


def _landmarks(words: list[str], number: int) -> list[str]:
    """The first words, in their order, that aren't too similar to one another."""
    words = words[:20 * number]
    codes, owner = _codes(words)
    codes = codes[np.append(True, owner[1:] != owner[:-1])]
    chosen, taken = [], np.zeros(len(words), bool)
    for n in range(len(words)):
        if not taken[n] and len(chosen) < number:
            chosen.append(words[n])
            taken |= _kernel(codes, codes[n:n + 1])[:, 0] > ALIKE
    return chosen


def _fit_words(found: dict[str, int], good: list[str], random: np.random.Generator) -> ToxicityModel:
    """Model of single words; ``found`` has the insults, most frequent first, with their numbers of texts."""
    bad = list(found)
    picked = _landmarks(bad, LANDMARKS * 3 // 4) + _landmarks(good, LANDMARKS // 4)
    bad = [*bad, *_misspelled(bad, random)]
    landmarks = _codes(dict.fromkeys(picked))[0]
    codes, owner = _codes(bad + good)
    labels = np.where(owner < len(bad), 1.0, -1.0)
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    strong = values > 1e-4 * values.max()
    whitened = vectors[:, strong] / np.sqrt(values[strong])
    features = np.column_stack([_kernel(codes, landmarks) @ whitened, np.ones(len(codes))])
    often = np.sqrt([found.get(w, found[bad[n % len(found)]]) for n, w in enumerate(bad)])
    weights = np.append(often / often.mean() * max(1.0, len(good) / len(bad) / 4), np.ones(len(good)))[owner]
    border = _support_vectors(features, labels, weights)
    table = np.zeros(1 << 18, np.float64)
    for numbers, weights in _subsequences(landmarks):
        np.add.at(table, numbers, weights * (whitened @ border[:-1])[:, None])
    return ToxicityModel(table.astype(np.float32), float(border[-1]))


def typical_words(bags: list[list[str]], toxic: np.ndarray) -> dict[str, int]:
    """Words that, as such or by their beginning, mark toxic texts beyond chance.

    Gives their numbers of toxic texts, most frequent first.

    Compares the texts of each kind that have a word or beginning by a
    likelihood ratio, with a threshold that rises with the number tried.
    """

    def stems(word: str) -> set[str]:
        return {word, word[:4], word[:5], word[:6]} if len(word) > 3 else {word}

    clean, bad = (Counter(s for b, t in zip(bags, toxic) if t == side for s in {s for w in b for s in stems(w)})
                  for side in (False, True))
    share = sum(toxic) / max(1, len(toxic))

    def surprise(stem: str) -> float:
        yes, no = bad[stem], clean[stem]
        if 2 * yes <= yes + no:
            return 0.0
        return yes * np.log(yes / (yes + no) / share) + (no * np.log(no / (yes + no) / (1 - share)) if no else 0)

    marked = {s for s in bad if surprise(s) > np.log(len(bad)) + 1}
    words = {w for b, t in zip(bags, toxic) if t for w in b if marked & stems(w) and (w in marked or not clean[w])}
    return {w: bad[w] for w in sorted(words, key=lambda w: (-bad[w], w))}


def fit(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Train on labelled texts, of which equal ones count once.

    With only one kind of label, every score is low or high.
    """
    known = dict(zip(texts, toxic))
    texts, toxic = list(known), list(known.values())
    bags = [sorted({_NOT_LETTER.sub("", w) for w in words_of(t)} - {""}) for t in texts]
    toxic = np.array(toxic, bool)
    bad_bags = [b for b, t in zip(bags, toxic) if t and b]
    good_words = sorted({w for b, t in zip(bags, toxic) if not t for w in b})
    examples = typical_words(bags, toxic)
    if not examples or not good_words:
        return ToxicityModel(np.zeros(1 << 18, np.float32), 0.0, (0.0, 0.0, 4.0 if bad_bags and not good_words else -4.0))
    random = np.random.default_rng(SEED)
    clean, found = set(good_words), examples
    others = list(random.choice(good_words, min(len(good_words), 4000), replace=False))
    for _ in range(ROUNDS):
        model = _fit_words(found, others, random)
        margins = model.margins(good_words)
        others = list(dict.fromkeys(others + [good_words[i] for i in np.argsort(-margins)[:500] if margins[i] > -1]))
        words = sorted({w for b in bad_bags for w in b} - clean)
        found = examples | {w: 1 for w, m in zip(words, model.margins(words)) if m > 0.5 and w not in examples}
    inputs = np.array([(*text_features(model.margins(b).tolist() if b else []), 1.0) for b in bags])
    # A toxic text whose insult is unknown says nothing about the scale of margins.
    useful = ~toxic | (inputs[:, 0] > math.log(LEAST_INSULT))
    model.scale = tuple(_logistic(inputs[useful], toxic[useful]).tolist())
    return model


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, drawn a little towards 0."""
    found = np.zeros(inputs.shape[1])
    for _ in range(40):
        chance = _chance(inputs @ found)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.05 * np.eye(len(found))
        step = np.linalg.solve(curve, inputs.T @ (chance - labels) + 0.05 * found)
        found = found - step * min(1.0, 5 / np.abs(step).max())
    return found


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", texts_a_class: int = TEXTS_A_CLASS) -> ToxicityModel:
    """Model from at most ``texts_a_class`` toxic and as many clean texts.

    Which labels of a larger table serve is settled by a hash of their ids, so
    that only these texts travel. Rows without a label or text are left out.
    """
    marks = labels.select(F.col(id_col).alias("marked"), F.col(label_col).cast("int").alias("label"))
    chosen = [marks.filter(F.col("label") == label).orderBy(F.xxhash64("marked"), "marked").limit(texts_a_class)
              for label in (0, 1)]
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
             .join(F.broadcast(chosen[0].union(chosen[1])), F.col("id") == F.col("marked"))
             .select("text", "label").collect())
    return fit([r["text"] for r in found], [r["label"] == 1 for r in found])


class Scorer:
    """Scores of whole texts; remembers the margins of words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        found, batch, size = [], [], 0
        for text in texts:
            batch.append(words_of(text or ""))
            size += len(text or "")
            if size > BATCH_CHARS:
                found += self._features(batch)
                batch, size = [], 0
        return self.model.score(np.array(found + self._features(batch)))

    def _features(self, bags: list[set[str]]) -> list[tuple[float, float]]:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list({w for bag in bags for w in bag if w not in self.known})
        for start in range(0, len(new), 4096):
            part = new[start:start + 4096]
            self.known.update(zip(part, self.model.margins(part).tolist()))
        return [text_features([*map(self.known.__getitem__, bag)]) for bag in bags]


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score low."""
    scorer = Scorer(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.scores(texts))

    return score(text)
