"""Class-based bigram language model over words grouped by exchange clustering.

A word's probability is that of its class after the class before it, times that
of the word within its class. Exchange clustering moves words to the class that makes the
training text most likely. The most frequent words start it, one at a time. Then all
frequent words change classes in rounds: Spark counts which classes stand around
each word, and each moves to the class whose company is most like its own, until that pays no more.
Rare words share classes by their last letters, so that words never seen have a class too.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import free_name, stored

# Stands for the end of a text; no word is empty.
END = ""
ENDINGS = 256
# Words whose neighbours are added up in one task.
BLOCK = 1024
# Counted places that travel in one row; larger rows would take much memory where Spark reads many of them at once.
PLACES = 8192
# Bytes of text that are coded at once, where smaller slices make no more rows to add up.
SLICE = 1 << 20


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts, A-Z in lower case and an end after each text, and how many each text has.

    Words are given as places in an array of distinct words.
    """
    empty = pa.scalar("", pa.large_string())
    clean = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")).cast(pa.large_string()))
    # A blank at the end leaves one empty word behind it: the end.
    ended = pc.if_else(pc.equal(clean, empty), empty, pc.binary_join_element_wise(clean, empty, pa.scalar(" ", empty.type)))
    split = pc.ascii_split_whitespace(ended)
    said = split.flatten().dictionary_encode()
    return said.indices.to_numpy(), said.dictionary, pc.list_value_length(split).to_numpy()


def slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """Slices of about ``most`` bytes; no text is cut. Memory that a slice took is given back before the next."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``n``. Tasks count first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                at, words, _ = coded_words(part)
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(np.bincount(at, minlength=len(words)))],
                                                 ["word", "n"])

    return texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def tokens(text: str | None) -> list[str]:
    """A text's words with A-Z lower-cased, then its end."""
    return [w.decode() for w in (text or "").encode().lower().split()] + [END]


class Units:
    """Clustering units of words: frequent words, then word endings."""

    def __init__(self, frequent: list[str], single: int):
        self.number = {w: i for i, w in enumerate(frequent[:single])}
        self.size = len(self.number) + ENDINGS

    def of(self, word: str) -> int:
        found = self.number.get(word)
        return len(self.number) + zlib.crc32(word[-2:].encode()) % ENDINGS if found is None else found


def code_texts(texts: DataFrame, text: str, units: Units) -> DataFrame:
    """All texts as numbers of units, written once for the passes that follow: many texts in each ``data``."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE):
                at, words, _ = coded_words(part)
                row = np.array([units.of(w) for w in words.to_pylist()], np.int32)[at]
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes()], pa.binary())], ["data"])

    return stored(texts.select(text).mapInArrow(code, "data binary"), "coded")


@contextmanager
def light_batches(spark: SparkSession, most: int = 4 << 20) -> Iterator[None]:
    """Send about ``most`` bytes to Python workers at once in the jobs that start here; coded texts are few, large rows."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for data in batch.column(0):
            yield np.frombuffer(data.as_py(), np.int32).astype(np.int64)


def count_pairs(coded: DataFrame, seed: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` seeds follows each other one; ``seed`` tells that of each unit. Texts start after an end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size ** 2, np.int64)
        for units in rows_of(batches):
            row = seed[units]
            total += np.bincount(np.roll(row, 1) * size + row, minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    with light_batches(coded.sparkSession):
        found = coded.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size ** 2)
    table[found["pair"].to_numpy(np.int64)] = found["n"]
    return table.reshape(size, size)


def block_row(block: int, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([near.tobytes()])], ["block", "data"])


def count_company(coded: DataFrame, k: np.ndarray, classes: int, use: Callable[[int, np.ndarray], pa.RecordBatch] = block_row,
                  schema: str = "block int, data binary") -> DataFrame:
    """How often each class stands before and after each unit, for blocks of units: ``block``, ``data``.

    Tasks send only the places of a block that they counted something for, and the counts. ``use`` makes the rows
    from a block's number and its table, one row for each unit, in the task that adds the table up. What needs less than the
    whole table is best worked out there: a table takes 1 MB with 64 classes, however few words the texts have.
    """
    width = 2 * classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((-(-len(k) // BLOCK), BLOCK * width), np.uint32)
        flat = total.reshape(-1)
        for row in rows_of(batches):
            for step, start in ((1, 0), (-1, classes)):
                near = row * width + (start + k[np.roll(row, step)])
                near.sort()
                first = np.flatnonzero(np.diff(near, prepend=-1))
                flat[near[first]] += np.diff(first, append=len(near)).astype(np.uint32)
        for block, part in enumerate(total):
            places = np.flatnonzero(part)
            some = [places[i:i + PLACES] for i in range(0, len(places), PLACES)]
            data = [np.stack([x.astype(np.uint32), part[x]]).tobytes() for x in some]
            yield pa.RecordBatch.from_arrays([pa.array([block] * len(data), pa.int32()), pa.array(data, pa.binary())], ["block", "data"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK * width, np.int64)
        for part in parts:
            block = part.column("block")[0]
            for data in part.column("data"):
                places, counts = np.frombuffer(data.as_py(), np.uint32).reshape(2, -1)
                total[places] += counts
        yield use(block.as_py(), total.reshape(BLOCK, width))

    return coded.mapInArrow(count, "block int, data binary").groupBy("block").applyInArrow(add, schema)


def move_all(coded: DataFrame, k: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each unit whose neighbours are most likely to be those of the unit; units never seen stay."""
    after, before = table + 0.1, table.T + 0.1
    company_of_class = np.log(np.hstack([before / before.sum(1, keepdims=True), after / after.sum(1, keepdims=True)]))

    def choose(block: int, near: np.ndarray) -> pa.RecordBatch:
        seen = np.flatnonzero(near.any(1))
        best = (near[seen] @ company_of_class.T).argmax(1)
        return pa.RecordBatch.from_arrays([pa.array(seen + block * BLOCK), pa.array(best)], ["unit", "k"])

    with light_batches(coded.sparkSession):
        moved = count_company(coded, k, len(table), choose, "unit long, k long").toPandas()
    out = k.copy()
    out[moved["unit"].to_numpy(np.int64)] = moved["k"]
    return out


def fit_of(table: np.ndarray) -> float:
    """Log likelihood of the class steps for each word, but for the words' own counts, which no class changes."""
    table = table.astype(float)
    logs = [(x * np.log(np.maximum(x, 1))).sum() for x in (table, table.sum(0), table.sum(1))]
    return (logs[0] - logs[1] - logs[2]) / max(table.sum(), 1)


def exchange(pairs: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """Class of each unit; every move raises the likelihood of the training text.

    Starts with units dealt out by number, and ends when a round moves none or
    after ``rounds`` rounds.
    """
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    k = np.arange(len(pairs)) % classes
    member = np.eye(classes)[k]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for u in range(len(pairs)):
            own = pairs[u, u]
            after = np.bincount(k, pairs[u], classes)
            before = np.bincount(k, pairs[:, u], classes)
            after[k[u]] -= own
            before[k[u]] -= own
            table[k[u]] -= after
            table[:, k[u]] -= before
            table[k[u], k[u]] -= own
            # Row b of the first and column b of the second table is what class b would get.
            gain = (f(table + after) - f(table)).sum(1) + (f(table + before[:, None]) - f(table)).sum(0)
            corner = np.diag(table)
            gain += f(corner + after + before + own) - f(corner + after) - f(corner + before) + f(corner)
            out, into = table.sum(1), table.sum(0)
            gain -= f(out + after.sum() + own) - f(out) + f(into + before.sum() + own) - f(into)
            best = int(gain.argmax())
            if gain[best] <= gain[k[u]] + 1e-6:
                best = int(k[u])
            moved += best != k[u]
            k[u] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += own
        if not moved:
            break
    return k


@dataclass
class ClassModel:
    """A fitted model. ``counts`` has every training word; the frequent ones are kept at hand as well."""

    units: Units
    classes: np.ndarray
    steps: np.ndarray  # log10 of the class after a class, over the words that share the class's emissions
    counts: DataFrame
    frequent: dict[str, int]
    tokens: int
    distinct: int


def train(texts: DataFrame, text: str = "text", classes: int = 64, single: int = 1000,
          frequent: int = 100_000, gain: float = 0.01) -> ClassModel:
    """Fit the model on all given texts; NULL ones count as empty.

    The ``frequent`` most frequent words have classes of their own choice, ``single`` of them from the start; rounds
    of moves go on while each adds ``gain`` or more to the log likelihood of a word. The counts of the frequent
    words travel with the tasks, those of the others are joined.
    """
    counts = stored(count_words(texts, text), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = {r["word"]: r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(frequent).collect()}
    units = Units(list(top), frequent)
    coded = code_texts(texts, text, units)
    # At first only the most frequent words stand alone, all others with those of the same ending.
    seeds = Units(list(top), single)
    seed = np.array([seeds.of(w) for w in top] + list(range(len(seeds.number), seeds.size)), np.int64)
    k = exchange(count_pairs(coded, seed, seeds.size), classes)[seed].astype(np.int64)
    table, better = None, k
    while True:
        steps = count_pairs(coded, better, classes)
        if table is not None and fit_of(steps) < fit_of(table) + gain:
            # The last moves did not pay; the better of both states stays.
            if fit_of(steps) > fit_of(table):
                table, k = steps, better
            break
        table, k = steps, better
        better = move_all(coded, k, table)

    @F.arrow_udf("int")
    def class_of(said: pa.Array) -> pa.Array:
        return pa.array([int(k[units.of(w)]) for w in said.to_pylist()], pa.int32())

    kinds = np.zeros(classes)
    for row in counts.groupBy(class_of("word").alias("k")).count().collect():
        kinds[row["k"]] = row["count"]
    single_step = (table.sum(0) + 1) / (table.sum() + classes)
    steps = (table + classes * single_step) / (table.sum(1, keepdims=True) + classes)
    # Within a class, a word seen c times has the share (c + 1) / (tokens + words + 1); one share is for new words.
    return ClassModel(units, k, np.log10(steps) - np.log10(table.sum(0) + kinds + 1), counts, top, total, distinct)


def score(docs: DataFrame, model: ClassModel, text: str = "text", name: str = "lm") -> DataFrame:
    """Add a struct with the log10 probabilities of each whole text.

    ``n_tokens`` are its words and its end, ``n_known`` those seen in training,
    ``base_score`` comes from word counts alone and ``score`` from the class model.
    A NULL text counts as empty. Repeated rows get equal results.

    Words outside the frequent ones are joined with the counts of all training
    words, so nothing that grows with the corpus is held in a task.
    """
    units, k, steps = model.units, model.classes, model.steps
    # The frequent words are the first units.
    logs_of = np.append(np.log10([model.frequent[w] + 1 for w in units.number]), np.zeros(ENDINGS))
    names = ["n_tokens", "n_known", "seen", "steps", "rare"]
    kinds = pa.struct(list(zip(names, [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())])))

    def walk_some(texts: pa.Array) -> pa.Array:
        at, words, sizes = coded_words(texts)
        unit = np.array([units.of(w) for w in words.to_pylist()])[at]
        path, new = k[unit], unit >= len(units.number)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        # The word before a text's first one is the end of the text before; the last end stands before the first text.
        n_new = np.add.reduceat(new.astype(np.int64), starts)
        rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_new)]), pa.int32()),
                                        words.take(pa.array(at[new])).cast(pa.string()))
        sums = [np.add.reduceat(x, starts) for x in (logs_of[unit], steps[np.roll(path, 1), path])]
        return pa.StructArray.from_arrays([pa.array(x) for x in (sizes.astype(np.int64), sizes - n_new, *sums)] + [rare], names)

    @F.arrow_udf("struct<n_tokens:long,n_known:long,seen:double,steps:double,rare:array<string>>")
    def walk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], kinds), *map(walk_some, slices(texts, SLICE))])

    row, known, more = (free_name(docs, n) for n in ("_row", "_known", "_seen"))
    walked = stored(docs.withColumn(name, walk(F.col(text))).drop(text).withColumn(row, F.monotonically_increasing_id()),
                    "walked")
    rare = walked.select(row, F.explode(f"{name}.rare").alias("word")).join(model.counts, "word")
    rare = rare.groupBy(row).agg(F.count(F.lit(1)).alias(known), F.sum(F.log10(F.col("n") + 1)).alias(more))
    lm = F.col(name)
    seen = lm["seen"] + F.coalesce(more, F.lit(0.0))
    share = float(np.log10(model.tokens + model.distinct + 1))
    result = F.struct(lm["n_tokens"].alias("n_tokens"), (lm["n_known"] + F.coalesce(known, F.lit(0))).alias("n_known"),
                      F.lit(model.tokens).cast("long").alias("train_tokens"),
                      (seen - lm["n_tokens"] * share).alias("base_score"), (seen + lm["steps"]).alias("score"))
    return walked.join(rare, row, "left").withColumn(name, result).drop(row, known, more)
