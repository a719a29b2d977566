"""Importance resampling: pick raw texts so that they resemble a target collection.

Words, marks and pairs of them are hashed into a fixed number of features. The
target and the raw texts each get a generative model over these features, a
text's weight is the ratio of the two, and a sample without replacement is drawn
by adding Gumbel noise to the log weights and keeping the largest sums.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import free_name
from lakeshore.operators.relational import rank_rows

PARTS = re.compile(r"\w+|[^\w\s]+")
FEATURES = 10_000


class Hashed(dict):
    """Hash of each word, computed once; short texts' words repeat a lot."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = zlib.crc32(word.encode())
        return found


def features(text: str | None, hashed: Hashed) -> np.ndarray:
    """Feature of each word and of each pair of neighbours in lower case."""
    words = PARTS.findall((text or "").lower())
    one = np.fromiter(map(hashed.__getitem__, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ one[1:]
    return (np.concatenate([one, two ^ (two >> np.uint64(32))]) % np.uint64(FEATURES)).astype(np.int64)


def feature_counts(docs: DataFrame, text: str) -> np.ndarray:
    """Occurrences of each feature in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hashed = np.zeros(FEATURES, np.int64), Hashed()
        for batch in batches:
            for one in batch.column(0):
                total += np.bincount(features(one.as_py(), hashed), minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(total)], ["feature", "n"])

    total = np.zeros(FEATURES)
    for row in docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def weigh(docs: DataFrame, target: DataFrame, text: str = "text", name: str = "log_weight") -> DataFrame:
    """Add each text's log importance: how much likelier it is under the target's model than under the raw one.

    Texts without a word, and all texts if the target is empty, get 0.
    """
    wanted, raw = feature_counts(target, text) + 1, feature_counts(docs, text) + 1
    gain = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()) if wanted.sum() > FEATURES else np.zeros(FEATURES)

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        hashed = Hashed()
        return pa.array([float(gain[features(t.as_py(), hashed)].sum()) for t in texts], pa.float64())

    return docs.withColumn(name, weight(F.col(text)))


def resample(weighted: DataFrame, share: float, key: list[str], weight: str = "log_weight", name: str = "kept",
             seed: int = 0) -> DataFrame:
    """Mark a sample of the given share of rows, drawn without replacement in proportion to their weights.

    The noise of a row depends on ``seed`` and its ``key``, so a repeated run draws the
    same sample. Repeated rows are drawn together.
    """
    even = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy, rank = free_name(weighted, "_noisy"), free_name(weighted, "_rank")
    ranked = rank_rows(weighted.withColumn(noisy, F.col(weight) - F.log(-F.log(even))),
                       [F.col(noisy).desc(), *[F.col(c) for c in key]], rank)
    return ranked.withColumn(name, F.col(rank) <= round(share * weighted.count())).drop(noisy, rank)
