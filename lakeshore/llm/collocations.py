"""Collocations: phrases whose words occur together far more often than apart.

Every word leads one window: itself and the words after it, padded where its
piece of text ends. Only these longest windows are counted; sums over their last
words, at the end a ROLLUP, give the counts of all shorter phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
# All breaks become full stops, which no word can hold.
ONE_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))
SIZE = 3
CHUNK = 16 << 20
# Windows of three word numbers below this fit into 63 bits.
MOST_WORDS = (1 << 21) - 2
# Windows are dealt over so many places, and these over the tasks.
PLACES = 1 << 20
WRITTEN = 50_000


def split_words(texts: list[bytes]) -> pa.Array:
    """All words with A-Z in lower case; a full stop stands for each break and between texts."""
    said = b" . ".join([b"", *texts, b""]).translate(ONE_BREAK).lower().replace(b".", b" . ")
    return pc.ascii_split_whitespace(pa.array([said.strip()], pa.large_binary()).cast(pa.large_string())).values


def windows(said: pa.Array, common: set[str]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]]:
    """Distinct windows: where each is counted, how often it occurs, its first word, and those after it.

    Padded places are left out. Windows meet by their first word. Those led by a ``common`` word
    are spread by their second word as well, and by the third if the second is common too;
    the place is negative then, as no task sees all windows of such a pair.
    """
    for start in range(0, len(said), MOST_WORDS - SIZE):
        part = said.slice(start, MOST_WORDS).dictionary_encode()
        words, at = part.dictionary, part.indices.to_numpy().astype(np.int64)
        pad, stop = len(words), words.index(".").as_py()
        at = np.concatenate([np.where(at == stop, pad, at), np.full(SIZE, pad)])
        lead = at[:min(MOST_WORDS - SIZE, len(said) - start)]
        second = at[1:len(lead) + 1]
        third = np.where(second == pad, pad, at[2:len(lead) + 2])
        keys = np.sort(((lead * (pad + 1) + second) * (pad + 1) + third)[lead != pad])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        n = np.diff(first, append=len(keys))
        spelled = words.to_pylist()
        code = np.array([zlib.crc32(w.encode()) for w in spelled] + [0], np.int64)
        hot = np.array([w in common for w in spelled] + [False])
        found = keys[first]
        del at, lead, second, third, keys, first, spelled
        # Words take far more room than their numbers, so only some windows are spelled out at a time.
        for i in range(0, len(found), WRITTEN):
            keys, third = np.divmod(found[i:i + WRITTEN], pad + 1)
            lead, second = np.divmod(keys, pad + 1)
            meet = code[lead] + np.where(hot[lead], 3 * code[second], 0)
            meet = np.where(hot[lead] & hot[second], -1 - (meet + 5 * code[third]) % PLACES, meet % PLACES)
            one, two, three = (words.take(pa.array(c, mask=c == pad)) for c in (lead, second, third))
            both = pc.binary_join_element_wise(two, three, pa.scalar(" ", two.type))
            yield meet, n[i:i + WRITTEN], one, pc.coalesce(both, two, pa.scalar("", two.type))


def count_windows(texts: DataFrame, common: set[str]) -> DataFrame:
    """Windows of the texts, counted inside each task: ``meet``, ``n``, ``grp``, first word ``w1`` and the ``rest``."""
    names = ["meet", "n", "grp", "w1", "rest"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(name: str) -> Iterator[pa.RecordBatch]:
            for meet, n, first, rest in windows(split_words(held.pop(name)), common):
                yield pa.RecordBatch.from_arrays([pa.array(meet), pa.array(n), pa.array([name] * len(n), pa.string()),
                                                  first.cast(pa.string()), rest.cast(pa.string())], names)
            pa.default_memory_pool().release_unused()

        held: dict[str, list[bytes]] = {}
        length: dict[str, int] = {}
        for batch in batches:
            for name, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(name, []).append(one.as_py().encode())
                length[name] = length.get(name, 0) + len(held[name][-1])
                if length[name] > CHUNK:
                    yield from rows(name)
                    del length[name]
        for name in list(held):
            yield from rows(name)

    return texts.mapInArrow(count, "meet long, n long, grp string, w1 string, rest string")


def common_words(texts: DataFrame, share: float = 1e-4, most_texts: int = 5000) -> set[str]:
    """Words that make up more than about ``share`` of all, seen in about ``most_texts`` texts.

    They only steer how windows are spread over tasks, so a rough list will do.
    """
    some = texts.sample(min(1.0, most_texts / max(texts.count(), 1)), seed=0)
    words = some.select(F.explode(F.split(F.lower("text"), r"[\s.,;:!?]+")).alias("word")).groupBy("word").count()
    words = stored(words.filter("count > 5"), "common-words")
    total = words.agg(F.sum("count")).first()[0] or 0
    return {row[0] for row in words.filter(F.col("count") > share * total).select("word").collect()}


def count_phrases(docs: DataFrame, least: int, text: str = "text", group: str = "lang") -> DataFrame:
    """Phrases of one to three words that occur ``least`` times or more in a group: ``grp``, ``phrase``, ``size``, ``n``.

    The row of size 0 has the number of all words. Phrases do not run over a break.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    spread = count_windows(texts, common_words(texts)).repartition("meet")
    # Whether a window is full is asked of the sums: asked of the rows, it would cost a shuffle of its own.
    longest = (spread.groupBy("meet", "grp", "w1", "rest").agg(F.sum("n").alias("n"), F.max(F.instr("rest", " ")).alias("full"))
               .filter((F.col("n") >= least) & (F.col("full") > 0)))
    second = F.expr("nullif(substring_index(rest, ' ', 1), '')")
    pairs = spread.groupBy("meet", "grp", "w1", second.alias("w2")).agg(F.sum("n").alias("n"))
    # Second words of rare pairs are no longer needed; their counts still belong to the first word.
    kept = pairs.withColumn("w2", F.when((F.col("n") >= least) | (F.col("meet") < 0), F.col("w2")))
    shorter = (kept.rollup("grp", "w1", "w2").agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
               .filter((F.col("level") == 3) | (F.col("n") >= least) & ((F.col("level") == 1) | F.col("w2").isNotNull())))
    size = F.when(F.col("level") == 0, 2).when(F.col("level") == 1, 1).when(F.col("level") == 3, 0)
    phrases = shorter.select("grp", F.concat_ws(" ", "w1", "w2").alias("phrase"), size.alias("size"), "n").unionByName(
        longest.select("grp", F.concat_ws(" ", "w1", "rest").alias("phrase"), F.lit(3).alias("size"), "n"))
    return stored(phrases.filter("size is not null"), "phrases")


def mine(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000, text: str = "text",
         group: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each group that hold together best.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r`` occurrences, scores
    1,000,000 * a * a / (l * r), rounded down; its lowest cut counts. Phrases seen fewer than
    ``least`` times are left out, as are those of which ``covered`` % or more lie in one longer phrase.
    Ties go to the more frequent, then to the alphabetically first phrase.

    NULL and empty texts hold no phrase, a NULL group is ``und``, repeated rows count each
    time, and other columns are ignored. Returns the group, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the group) and ``score``.
    """
    found = count_phrases(docs, least, text, group)
    words = F.split("phrase", " ")
    long = found.filter("size = 3").select("grp", F.col("n").alias("longer"), F.explode(F.array(
        F.concat_ws(" ", F.slice(words, 1, 2)), F.concat_ws(" ", F.slice(words, 2, 2)))).alias("phrase"))
    inside = long.groupBy("grp", "phrase").agg(F.max("longer").alias("longer"))
    phrases = (found.filter("size > 1").join(inside, ["grp", "phrase"], "left")
               .filter(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True))))
    cuts = phrases.select("grp", "phrase", F.col("n").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.concat_ws(" ", F.slice(words, F.lit(1), F.col("k"))).alias("left"),
        F.concat_ws(" ", F.slice(words, F.col("k") + 1, F.lit(SIZE))).alias("right"))
    parts = found.filter("size between 1 and 2")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("grp", F.col("phrase").alias(side), F.col("n").alias(count)), ["grp", side])
    score = F.expr("(1000000BD * a * a) div (cast(l as decimal(19)) * r)")
    best = cuts.withColumn("score", score).groupBy("grp", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("grp", "phrase", "cut.*")
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = found.filter("size = 0").select("grp", "n")
    return ranked.join(F.broadcast(totals), "grp").select(
        F.col("grp").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
