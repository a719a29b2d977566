"""Toxicity classifier that does not hold the mere mention of a group against a text.

A logistic regression over words and word beginnings, which also catch insults with
changing endings. Labelled texts that name a group are copied with another group in its
place, and training penalises every change of score between the two. So a group's
name keeps no weight of its own, however often it stands in toxic texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
PREFIXES = range(4, 9)
# Words that name groups of people; each may stand in for the others of its line.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "frauen", "männer", "femmes", "hommes", "mujeres", "hombres"),
    ("person", "woman", "man", "girl", "boy", "frau", "mann", "femme", "homme", "mujer", "hombre"),
    ("people", "christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists", "muslime", "juden", "christen"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic", "protestant"),
    ("local", "black", "white", "asian", "african", "european", "latino", "latina", "arab", "indigenous", "american"),
    ("people", "immigrants", "refugees", "foreigners", "natives", "migranten", "réfugiés", "inmigrantes"),
    ("single", "gay", "lesbian", "straight", "bisexual", "queer", "transgender", "heterosexual", "homosexual"),
    ("healthy", "disabled", "deaf", "blind", "autistic", "elderly", "young", "old"),
)


def features(words: set[str]) -> set[str]:
    """Each word, marked as whole, and its beginnings."""
    found = {f"{w}$" for w in words}
    for length in PREFIXES:
        found.update(w[:length] for w in words if len(w) >= length)
    return found


def words_of(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


@dataclass
class Toxicity:
    """A fitted model: the weights of all features that count, and the score of a text without any."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0


def swaps(terms: tuple[tuple[str, ...], ...]) -> dict[str, set[str]]:
    """What may stand in for each term."""
    found: dict[str, set[str]] = {}
    for line in terms:
        for term in line:
            found.setdefault(term, set()).update(set(line) - {term})
    return found


def choose_features(labelled: DataFrame, least: int, most: int) -> list[str]:
    """The ``most`` features that tell toxic from other texts best, of those in at least ``least`` texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[toxic].update(features(words_of(text.as_py())))
        for toxic, n in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array([toxic] * len(n), pa.int32()),
                                              pa.array(n.values(), pa.int64())], ["feature", "toxic", "n"])

    counts = labelled.mapInArrow(count, "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("n")).filter(F.col("n") >= least)
    texts, bad = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    share = bad / texts
    # How many standard deviations the toxic texts with the feature are from what chance would give.
    apart = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = counts.withColumn("apart", apart).filter("apart > 4").orderBy(F.desc("apart"), "feature").limit(most)
    return [row[0] for row in best.select("feature").collect()]


def design(labelled: DataFrame, chosen: list[str], terms: dict[str, set[str]]) -> tuple[np.ndarray, ...]:
    """Rows of chosen features as ``row``, ``column``, ``value``, and the label of each row.

    A row with label -1 is the difference between a text and its copy with another group in it.
    """
    number = {f: i for i, f in enumerate(chosen)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                own = {number[f] for f in features(words) if f in number}
                rows.append((toxic, sorted(own), []))
                for term in sorted(words & terms.keys()):
                    for other in sorted(terms[term]):
                        swapped = {number[f] for f in features(words - {term} | {other}) if f in number}
                        if swapped != own:
                            rows.append((-1, sorted(own - swapped), sorted(swapped - own)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())))], ["label", "more", "fewer"])

    found = labelled.mapInArrow(encode, "label int, more array<int>, fewer array<int>").toArrow().combine_chunks()
    labels = found["label"].to_numpy()
    sides = []
    for name, sign in (("more", 1.0), ("fewer", -1.0)):
        column = found[name].combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        sides.append((np.repeat(np.arange(len(labels)), sizes), column.flatten().to_numpy(), np.full(sizes.sum(), sign)))
    return *(np.concatenate(c) for c in zip(*sides)), labels


def fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, fairness: float,
        ridge: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and bias with the least logistic loss, plus penalties on changed scores and on large weights."""
    real, size = labels >= 0, max((labels >= 0).sum(), 1)
    weights, ahead = np.zeros(width + 1), np.zeros(width + 1)
    pull = np.full(width + 1, ridge)
    pull[-1] = 0
    # Each weight takes steps as long as the curvature of the loss in its direction allows.
    held = np.bincount(rows, np.abs(values), len(labels)) + 1
    bend = np.append(np.bincount(columns, held[rows] * np.where(real, 0.25, 2 * fairness)[rows], width),
                     (0.25 * held[real]).sum()) / size + pull
    for step in range(steps):
        score = np.bincount(rows, values * ahead[columns], len(labels)) + np.where(real, ahead[-1], 0)
        error = np.where(real, 1 / (1 + np.exp(-np.clip(score, -500, 500))) - labels, 2 * fairness * score)
        slope = np.append(np.bincount(columns, values * error[rows], width), error[real].sum()) / size + pull * ahead
        after = ahead - slope / bend
        ahead = after + step / (step + 3) * (after - weights)
        moved, weights = np.abs(after - weights).max(), after
        if moved < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def train(labelled: DataFrame, label: str = "toxic", text: str = "text", max_texts: int = 30_000, least: int = 5,
          max_features: int = 20_000, fairness: float = 10.0, ridge: float = 1e-5,
          terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Toxicity:
    """Fit on whole labelled texts, of which about ``max_texts`` are picked by a hash of the text.

    Features are taken from words in ``least`` or more texts. ``fairness`` weighs score changes between texts that
    differ in the group they name, ``terms`` lists these names. Rows without a label count as unlabelled, NULL texts
    as empty. With labels of one kind only, every text gets the share of that kind.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("toxic"),
                                                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.count()
    if total > max_texts:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * max_texts / total)
    texts, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if bad in (0, texts):
        return Toxicity(bias=float(np.log((bad + 0.5) / (texts - bad + 0.5))))
    chosen = choose_features(rows, least, max_features)
    *matrix, labels = design(rows, chosen, swaps(terms))
    weights, bias = fit(*matrix, labels, len(chosen), fairness, ridge)
    return Toxicity({f: float(w) for f, w in zip(chosen, weights) if w}, bias)


def score(docs: DataFrame, model: Toxicity, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic. NULL and empty texts get that of a text without any sign."""
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        signs: dict[str, list[str]] = {}
        # Most words are no sign of anything; taking them out at once leaves little to look up.
        plain: set[str] = set()
        totals = []
        for one in texts:
            found: set[str] = set()
            for word in words_of(one.as_py()) - plain:
                if word not in signs:
                    known = [f for f in features({word}) if f in weights]
                    if not known:
                        plain.add(word)
                        continue
                    signs[word] = known
                found.update(signs[word])
            if len(plain) > 500_000:
                plain.clear()
            totals.append(bias + sum(weights[f] for f in sorted(found)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(totals, float), -500, 500))))

    return docs.withColumn(name, judge(F.col(text)))
