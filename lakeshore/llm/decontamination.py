"""Benchmark decontamination by greedy string tiling.

A document that shares a run of words with a benchmark item is tiled against
it: the longest common run of words that no tile covers yet becomes a tile, again and
again. The share of the item under tiles tells how much of it the document
gives away, in whatever order its parts appear.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

# Thai, Lao, Burmese, Khmer, kana and Chinese characters: written without spaces, so each counts as a word.
UNSPACED = (r"\u0E01-\u0E3A\u0E40-\u0E4E\u0E81-\u0ECE\u1000-\u1049\u1780-\u17D3\u3005-\u3007\u3041-\u309F\u30A1-\u30FA"
            r"\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF")
WORDS = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
# Characters that say about as much as a word's three letters.
DENSE = re.compile(f"[{UNSPACED}]")
BASE = 0x9E3779B97F4A7C15 | 1
TILES = "array<struct<item_start:int,doc_start:int,length:int>>"


def _spread(ids: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word id, so that sums over words tell sequences apart."""
    wide = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (wide ^ (wide >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


class Running:
    """Karp-Rabin hashes of all runs of any one length in a sequence of words."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.free = ids, np.ones(len(ids), bool)
        self.powers = np.cumprod(np.full(len(ids) + 1, BASE, np.uint64), dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_spread(ids) * self.powers[:-1], dtype=np.uint64)])

    def hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of each run of ``length`` words that no tile touches."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[length:] == taken[:len(taken) - length])
        # Runs at different places compare equal once raised to the same power.
        return (self.sums[starts + length] - self.sums[starts]) * self.powers[len(self.ids) - starts], starts


def tile(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs of at least ``least`` words, longest first.

    Each is (start in the item, start in the document, length). Of equally long
    runs, the first in the document is taken, with its first place in the item.
    """
    size = max(len(item), len(doc))
    a, b = Running(np.pad(item, (0, size - len(item)), constant_values=-1)), Running(np.pad(doc, (0, size - len(doc)), constant_values=-2))
    a.free[len(item):] = b.free[len(doc):] = False
    tiles: list[tuple[int, int, int]] = []
    low, high = least, min(len(item), len(doc))

    def common(length: int) -> list[tuple[int, int]]:
        (ha, sa), (hb, sb) = a.hashes(length), b.hashes(length)
        values, first = np.unique(ha, return_index=True)
        at = np.minimum(np.searchsorted(values, hb), max(len(values) - 1, 0))
        hits = np.flatnonzero(values[at] == hb) if len(values) else []
        return [(int(sa[first[at[i]]]), int(sb[i])) for i in hits
                if np.array_equal(item[sa[first[at[i]]]:][:length], doc[sb[i]:][:length])]

    while high >= low:
        # If a run of some length is shared, so are its parts: halve the range to find the longest.
        short, long = low - 1, high
        while short < long:
            middle = (short + long + 1) // 2
            short, long = (middle, long) if common(middle) else (short, middle - 1)
        if short < low:
            break
        for i, j in common(short):
            if a.free[i:i + short].all() and b.free[j:j + short].all():
                a.free[i:i + short] = b.free[j:j + short] = False
                tiles.append((i, j, short))
        high = short
    return tiles


def telling(words: list[str], least_letters: int) -> bool:
    """Whether a text of these words is long enough that its presence elsewhere is no chance: three words and some letters."""
    return len(words) >= 3 and sum(3 if DENSE.match(w) else len(w) for w in words) >= least_letters


class Index:
    """Words and seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], seed: int, least_letters: int):
        split = [(item, words) for item, text in items if telling(words := WORDS.findall(text.lower()), least_letters)]
        self.seed = seed
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in split for w in words), 1)}
        self.items = [(item, np.array([self.vocabulary[w] for w in words], np.int32)) for item, words in split]
        # Hashes and their items by run length: the seed, or all of an item that is shorter.
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.array([min(seed, len(ids)) for _, ids in self.items], int)
        for length in set(lengths.tolist()) - {0}:
            owners = np.flatnonzero(lengths == length)
            hashed = [self.seeds(self.items[i][1], length) for i in owners]
            seeds, owner = np.concatenate(hashed), np.repeat(owners, [len(h) for h in hashed])
            order = np.argsort(seeds, kind="stable")
            self.tables[length] = seeds[order], owner[order]

    def seeds(self, ids: np.ndarray, length: int) -> np.ndarray:
        """Hash of each run of ``length`` words."""
        wide = _spread(ids)
        total = np.zeros(max(len(ids) - length + 1, 0), np.uint64)
        for i in range(length if len(total) else 0):
            total = total * np.uint64(BASE) + wide[i:len(wide) - length + 1 + i]
        return total

    def leaks(self, text: str | None, coverage: float) -> list[dict]:
        """Items of which the text's tiles cover at least the given share."""
        words = WORDS.findall((text or "").lower())
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        found: dict[int, list[int]] = {}
        for length, (known, owners) in self.tables.items():
            seeds = self.seeds(ids, length)
            at = np.searchsorted(known, seeds)
            for place in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == seeds):
                for owner in set(owners[at[place]:np.searchsorted(known, seeds[place], "right")].tolist()):
                    found.setdefault(owner, []).append(int(place))
        out = []
        for owner, places in sorted(found.items()):
            item, own = self.items[owner]
            # Tiles hold seeds, so words farther from a seed than the item is long cannot matter.
            near = np.zeros(len(ids) + 1, np.int64)
            np.add.at(near, np.maximum(np.array(places) - len(own), 0), 1)
            np.add.at(near, np.minimum(np.array(places) + len(own), len(ids)), -1)
            window = np.flatnonzero(np.cumsum(near)[:-1])
            cut = np.where(np.diff(window, prepend=window[0]) > 1, 1, 0)
            # A word that is in no item separates stretches that are not adjacent in the document.
            shift = np.arange(len(window)) + np.cumsum(cut)
            region = np.zeros(shift[-1] + 1, np.int32)
            region[shift] = ids[window]
            origin = np.zeros(len(region), np.int64)
            origin[shift] = window
            tiles = tile(own, region, min(self.seed, len(own)))
            covered = sum(length for _, _, length in tiles)
            if covered >= coverage * len(own):
                out.append({"item_id": item, "item_words": len(own), "covered_words": covered,
                            "tiles": [{"item_start": i, "doc_start": int(origin[j]), "length": n} for i, j, n in tiles]})
        return out


def find_leaks(docs: DataFrame, items: DataFrame, name: str = "leaks", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", seed: int = 5, coverage: float = 0.6, least_letters: int = 12,
               block_chars: int = 20_000_000) -> DataFrame:
    """Add an array of the benchmark items that each document gives away.

    An entry has ``item_id``, ``item_words``, ``covered_words`` and the tiles. Words
    are compared in lower case without punctuation. An item counts when tiles of
    at least ``seed`` words cover the share ``coverage`` of its words; an item of fewer
    words must occur as a whole. In scripts without spaces, each character is a word of three letters.
    Items of fewer than three words or ``least_letters`` letters occur anywhere by chance and never count. NULL texts and empty texts never match. A repeated item is reported as often as it occurs.

    The benchmark goes to the executors in blocks of about ``block_chars`` characters, one after another,
    and what was found is written in between, so no process ever holds more than one block. Documents are not shuffled.
    """
    items = items.filter(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long"), F.col(item_text))
    chars = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    kind = f"array<struct<item_id:long,item_words:int,covered_words:int,tiles:{TILES}>>"
    found = docs
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block)
        leaks = _search(Index([tuple(r) for r in part.collect()], seed, least_letters), coverage, kind)(F.col(text))
        found = found.withColumn(name, leaks if block == 0 else F.concat(name, leaks))
        if blocks > 1:
            found = stored(found, "leaks")
    return found


def _search(index: Index, coverage: float, kind: str):
    """The search for one block of items as a column function."""
    tiles = pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]))
    out = pa.list_(pa.struct([("item_id", pa.int64()), ("item_words", pa.int32()), ("covered_words", pa.int32()),
                              ("tiles", tiles)]))

    @F.arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.leaks(t.as_py(), coverage) for t in texts], out)

    return search
