"""Language identification with byte-level prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, filled once
from labelled texts and then frozen. A text's code length under a language is
the exact number of bits an arithmetic coder would need with that tree; the
language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import crc_split, free_name

ORDER = 3
# Stands before every text, so that its first bytes have a full context.
PAD = "\n" * ORDER
UNKNOWN = "und"
POSITIONS = 1 << 18


def _windows(data: np.ndarray) -> np.ndarray:
    """Each run of ``ORDER + 1`` bytes as one number, the earliest byte highest."""
    wide = data.astype(np.uint32)
    return (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends."""
    binary = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def count_grams(labelled: DataFrame, lang: str, text: str) -> DataFrame:
    """Occurrences of each four-byte window per language: ``lang``, ``gram``, ``n``.

    Windows are counted inside each task first, so the shuffle carries distinct
    windows only.
    """
    def count(batches):
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in set(langs):
                data, _ = _flat(batch.column(1).filter(pa.array(langs == name)))
                grams = [_windows(data[i:i + POSITIONS + ORDER]) for i in range(0, max(len(data) - ORDER, 0), POSITIONS)]
                parts = [np.unique(g, return_counts=True) for g in grams] + ([totals[name]] if name in totals else [])
                if parts:
                    keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                    totals[name] = keys, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)
        for name, (keys, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()),
                                              pa.array(keys.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    rows = labelled.select(F.col(lang).cast("string"), F.concat(F.lit(PAD), F.lower(text)))
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Frozen context trees of all languages, laid out for scoring many bytes at once.

    Level k holds, for each run of k + 1 bytes seen in training, the bits that
    its last byte costs after the first k, in every language; and for each
    context of k bytes the bits of an escape to the next shorter context. A byte
    that no context has seen costs 8 bits after the last escape.
    """

    def __init__(self, langs: list[str], grams: np.ndarray, lang_ids: np.ndarray, n: np.ndarray):
        self.langs, self.keys, self.bits, self.contexts, self.escapes = langs, [], [], [], []
        for k in range(ORDER + 1):
            keys, row = np.unique(grams & (256 ** (k + 1) - 1), return_inverse=True)
            counts = np.zeros((len(keys), len(langs)))
            np.add.at(counts, (row, lang_ids), n)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, of, counts)
            np.add.at(distinct, of, counts > 0)
            seen = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / seen), 0)
            shorter = self.cost(keys & (256 ** k - 1), k - 1)
            known = -np.log2(np.maximum(counts, 1) / seen[of])
            self.keys.append(keys.astype(np.uint32))
            self.bits.append(np.where(counts > 0, known, escape[of] + shorter).astype(np.float32))
            self.contexts.append(contexts.astype(np.uint32))
            self.escapes.append(escape.astype(np.float32))

    def cost(self, grams: np.ndarray, k: int = ORDER) -> np.ndarray:
        """Bits for the last byte of each run of ``k + 1`` bytes, one column per language."""
        if k < 0:
            return np.full((len(grams), len(self.langs)), 8, np.float32)
        at = np.minimum(np.searchsorted(self.keys[k], grams), len(self.keys[k]) - 1)
        bits = self.bits[k][at]
        missing = np.flatnonzero(self.keys[k][at] != grams)
        if len(missing):
            rare = grams[missing]
            # At level 0 the shorter run is empty, and the only context is the empty one.
            rest = self.cost(rare & np.uint32(256 ** k - 1), k - 1)
            at = np.minimum(np.searchsorted(self.contexts[k], rare >> 8), len(self.contexts[k]) - 1)
            found = (self.contexts[k][at] == rare >> 8)[:, None]
            bits[missing] = rest + np.where(found, self.escapes[k][at], 0)
        return bits

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each padded text in each language."""
        data, ends = _flat(texts)
        total = np.zeros((len(texts), len(self.langs)))
        for first in range(0, max(len(data) - ORDER, 0), POSITIONS):
            windows = pa.array(_windows(data[first:first + POSITIONS + ORDER])).dictionary_encode()
            # A text repeats most of its windows, and each distinct one is looked up once.
            bits = self.cost(windows.dictionary.to_numpy()).take(windows.indices.to_numpy(), 0)
            last = first + len(bits)
            # Windows that run over a text's end belong to no text.
            a, b = np.searchsorted(ends, first, "right") - 1, np.searchsorted(ends, last, "left")
            begin = np.clip(ends[a:b], first, last) - first
            stop = np.clip(ends[a + 1:b + 1] - ORDER, first, last) - first
            edges = np.column_stack([begin, stop]).ravel()
            sums = np.add.reduceat(bits, edges[edges < len(bits)], 0, dtype=np.float64)[::2]
            total[a:b] += np.where((stop > begin)[:, None], sums, 0)
        return total


def train(labelled: DataFrame, lang: str = "lang", text: str = "text", max_texts: int = 20_000) -> ContextTrees | None:
    """Fill the context trees from labelled texts; None if there is none.

    At most about ``max_texts`` whole texts per language are used, picked by a
    hash of the text, so the trees' size does not grow with the corpus. Rows
    without a language or a text are ignored.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = rows.groupBy(F.col(lang).alias("name")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return None
    share = F.lit(1.0)
    for row in sizes:
        if row.n > max_texts:
            share = F.when(F.col(lang) == row.name, max_texts / row.n).otherwise(share)
    picked = rows.filter(F.pmod(F.xxhash64(F.col(text)), F.lit(1_000_000)) < share * 1_000_000)
    grams = count_grams(picked, lang, text).toPandas()
    langs = sorted(grams["lang"].unique())
    ids = np.searchsorted(np.array(langs, dtype=object), grams["lang"].to_numpy(object))
    return ContextTrees(langs, grams["gram"].to_numpy(np.int64), ids, grams["n"].to_numpy(np.float64)) if langs else None


def identify(docs: DataFrame, model: ContextTrees | None, text: str = "text", lang_pred: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and its posterior probability.

    A text that is NULL or has no letter gets ``und`` and score 0, as does every
    text when there is no model. Texts that cost the same in two languages go to
    the alphabetically first.
    """
    if model is None:
        return docs.withColumns({lang_pred: F.lit(UNKNOWN), score: F.lit(0.0)})

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts)
        best = bits.argmin(1)
        odds = np.exp2(bits.min(1)[:, None] - bits).sum(1)
        return pa.StructArray.from_arrays([pa.array(model.langs, pa.string()).take(pa.array(best)),
                                           pa.array(1 / odds)], ["lang", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    said = predict(F.concat(F.lit(PAD), F.lower(F.coalesce(F.col(text), F.lit("")))))
    out = free_name(docs, "_said")
    return (docs.withColumn(out, F.struct(letters.alias("letters"), said.alias("best")))
            .withColumns({lang_pred: F.when(F.col(f"{out}.letters"), F.col(f"{out}.best.lang")).otherwise(UNKNOWN),
                          score: F.when(F.col(f"{out}.letters"), F.col(f"{out}.best.score")).otherwise(0.0)})
            .drop(out))


def keep_known(docs: DataFrame, lang: str = "lang", text: str = "text", slack: float = 2.0) -> DataFrame:
    """The rows whose text is in one of the labelled languages.

    A tenth of the labelled texts stays out of training and shows how many bits a
    byte of known language costs. Texts that need more than ``slack`` times what 99 % of
    these need, in the language where that is most, are in no known language, nor are
    those without a letter. With too few labels to tell, all texts with a letter stay.
    """
    rows = docs.filter(F.col(text).rlike(r"\p{L}"))
    unseen = crc_split(F.col(text), 10, 0)
    model = train(rows.filter(~unseen), lang, text)
    if model is None:
        return rows

    @F.arrow_udf("double")
    def bits_per_byte(texts: pa.Array) -> pa.Array:
        sizes = np.diff(_flat(texts)[1]) - ORDER
        return pa.array(model.code_lengths(texts).min(1) / np.maximum(sizes, 1))

    cost = bits_per_byte(F.concat(F.lit(PAD), F.lower(text)))
    usual = (rows.filter(unseen & F.col(lang).isNotNull()).select(F.col(lang).alias("name"), cost.alias("bits"))
             .groupBy("name").agg(F.percentile_approx("bits", 0.99).alias("bits")).agg(F.max("bits")).first()[0])
    return rows if usual is None else rows.filter(cost <= slack * usual)
