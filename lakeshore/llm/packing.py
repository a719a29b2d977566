"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents of equal length are interchangeable, so the plan is made from the
number of documents of each length, which never exceeds the sequence length:
long ones are rounded up within groups of equal cardinality, a linear program
finds the best configurations of these few sizes, actual documents take the
places, and short ones fill the gaps by best fit. Documents then look up
their place in the plan by length and rank.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import number_rows, stored, worker_state

# Stretches of text whose ids a worker remembers, about 50 MB of them.
CHUNKS = 250_000
MARKS = ".,!"
END = b"\0\0\0\0"


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenBytes(dict):
    """Little-endian 32-bit token ids of each stretch of text between white space, computed once."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        sample = ("one", "Two,", "three", "Qwzxj.")
        if self.ids([" ".join(sample), "one\nTwo,\n three\t Qwzxj."]) != [sum(self.ids(list(sample)), [])] * 2:
            raise ValueError(f"{path}: tokens of this tokenizer depend on white space")
        self.marks = {"": b""} | dict(zip(MARKS, self.whole(list(MARKS))))
        # Many tokenizers hand a plain word in lower case to their model, each letter on its own rewritten, if at
        # all. Where samples with every Latin letter show that, this faster way is taken for words of such letters.
        split = self.tokenizer.pre_tokenizer
        latin = [c for c in map(chr, range(0x100)) if c.isalpha()]
        self.letters = {ord(c): split.pre_tokenize_str(c)[0][0] for c in latin if split}
        self.plain = all(self.word(w.rstrip(MARKS)) + self.whole([w[-1]])[0] == self.whole([w])[0]
                         for w in ("Two,", "Qwzxj.", "Größenwahnübung!", "Éêçàñó.", *(f"n{c}{c}m." for c in latin)))

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def whole(self, texts: list[str]) -> list[bytes]:
        return [pack_ids(ids) for ids in self.ids(texts)]

    def word(self, word: str) -> bytes:
        return pack_ids([t.id for t in self.tokenizer.model.tokenize(word.lower().translate(self.letters))])

    def learn(self, chunks: list[str]) -> None:
        """Add the ids of new stretches of text."""
        rest = []
        for chunk in chunks:
            mark = chunk[-1:] if chunk[-1:] in self.marks else ""
            word = chunk.removesuffix(mark)
            if self.plain and word.isalpha() and max(word) <= "\xff":
                self[chunk] = (self.get(word) or self.word(word)) + self.marks[mark]
            else:
                rest.append(chunk)
        for i in range(0, len(rest), 1000):
            self.update(zip(rest[i:i + 1000], self.whole(rest[i:i + 1000])))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        chunks = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        new = [c for c in set(chunks) if c not in self]
        if len(self) + len(new) > CHUNKS:
            self.clear()
            new = list(set(chunks))
        self.learn(new)
        return b"".join(map(self.__getitem__, chunks))


def token_pieces(docs: DataFrame, tokenizer: str, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``size``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A NULL text
    counts as empty and has the closing id alone.
    """
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pa.Array) -> pa.Array:
        tokens = worker_state(("tokens", tokenizer), lambda: TokenBytes(tokenizer))
        out = []
        for one in texts:
            data = tokens.encode(one.as_py() or "") + END
            parts = [data[i:i + 4 * size] for i in range(0, len(data), 4 * size)]
            out.append([{"piece": i, "start": i * size, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                        for i, p in enumerate(parts)])
        return pa.array(out, pa.list_(pa.struct(fields)))

    return docs.select(F.col(doc_id), F.explode(cut(F.col(text))).alias("p")).select(doc_id, "p.*")


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of sizes, to meet the demand with the fewest sequences.

    Solves the linear program by column generation: the dual values of the
    current combinations price the sizes, and a knapsack over these prices finds a
    better combination or shows that there is none. Fractions are rounded down, so a
    few items of each size stay over.
    """
    k, most = len(sizes), capacity // sizes.min()
    basis = np.diag(capacity // sizes).astype(float)
    times = demand / np.diag(basis)
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(50 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        best, picks = np.zeros(capacity + 1), []
        for _ in range(most):
            values = np.where(room >= 0, best[np.maximum(room, 0)] + prices[:, None], -1)
            pick = values.argmax(0)
            gain = values[pick, np.arange(capacity + 1)]
            picks.append(np.where(gain > best, pick, -1))
            best = np.maximum(best, gain)
        if best[capacity] <= 1 + 1e-6:
            break
        column, left = np.zeros(k), capacity
        for pick in reversed(picks):
            if pick[left] >= 0:
                column[pick[left]] += 1
                left -= sizes[pick[left]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        times = np.maximum(times - ratio[out] * change, 0)
        times[out] = ratio[out]
        basis[:, out] = column
    return [(basis[:, i].astype(int), int(times[i] + 1e-9)) for i in range(k) if times[i] >= 1]


class Plan:
    """Places for all documents, in runs of equal length.

    A row (length, rank, n, each, sequence, offset) puts the ``n`` documents of
    this length from this rank on into consecutive sequences, ``each`` of them side
    by side from the offset on.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 24, small: float = 1 / 4):
        self.capacity, self.rows, self.sequences = capacity, [], 0
        self.rank = dict.fromkeys(counts, 0)
        self.left = dict(counts)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free space: first, number
        large = sorted(n for n in counts if capacity * small < n < capacity)
        if large:
            self.pack_large(large, groups)
        for length in sorted(counts, reverse=True):
            self.best_fit(length)

    def used(self) -> int:
        """Number of sequences that hold a document."""
        return self.sequences - sum(number for _, number in self.open[self.capacity])

    def put(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.rank[length], n, each, sequence, offset))
        self.rank[length] += n
        self.left[length] -= n

    def pack_large(self, lengths: list[int], groups: int) -> None:
        """Fill configurations of rounded sizes with actual documents."""
        counts = np.array([self.left[n] for n in lengths])
        group = (np.cumsum(counts) - counts) * groups // counts.sum()
        sizes = np.array([max(n for n, g in zip(lengths, group) if g == at) for at in np.unique(group)])
        demand = np.bincount(np.unique(group, return_inverse=True)[1], counts)
        for column, times in configurations(sizes, demand, self.capacity):
            slots = np.repeat(sizes, column)[::-1].tolist()
            runs = [(self.sequences, times, 0)]
            self.sequences += times
            for turn, size in enumerate(slots, 1):
                filled = []
                for first, number, used in runs:
                    while number:
                        # Documents are shorter than their rounded size; the last one may use all that they left.
                        at = bisect_right(lengths, self.capacity - used if turn == len(slots) else size)
                        if not at:
                            filled.append((first, number, used))
                            break
                        length = lengths[at - 1]
                        n = min(number, self.left[length])
                        self.put(length, n, 1, first, used)
                        filled.append((first, n, used + length))
                        first, number = first + n, number - n
                        if not self.left[length]:
                            del lengths[at - 1]
                runs = filled
            for first, number, used in runs:
                self.open[self.capacity - used].append((first, number))

    def best_fit(self, length: int) -> None:
        """Put all documents of one length where the least space is left, opening sequences when none has room."""
        free = length
        while self.left[length]:
            while free <= self.capacity and not self.open[free]:
                free += 1
            if free > self.capacity:
                number = max(self.left[length] // (self.capacity // length), 1)
                self.open[self.capacity].append((self.sequences, number))
                self.sequences += number
                free = self.capacity
            first, number = self.open[free].pop()
            each = min(free // length, self.left[length])
            used = min(number, self.left[length] // each)
            self.put(length, used * each, each, first, self.capacity - free)
            if used < number:
                self.open[free].append((first + used, number - used))
            rest = free - each * length
            self.open[rest].append((first, used))


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents longer than a
    sequence are cut. The pieces of a sequence follow each other without a gap.
    Repeated rows are packed as often as they occur; a NULL id is kept as it is.
    """
    pieces = stored(token_pieces(docs, tokenizer, size, doc_id, text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = min((Plan(counts, size, small=small) for small in (1 / 4, 1 / 3)), key=Plan.used)
    rows = np.array(sorted(plan.rows), np.int64).reshape(-1, 6)
    starts = (rows[:, 0] << 44) + rows[:, 1]

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        row = rows[np.searchsorted(starts, (length << 44) + rank, "right") - 1]
        at = rank - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 4] + at // row[:, 3]),
                                           pa.array(row[:, 5] + at % row[:, 3] * length)], ["sequence_id", "offset"])

    ranked = number_rows(pieces, "length", [doc_id, "piece", "ids_crc32"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        doc_id, "piece", "start", "length", "ids_crc32", "_place.*")
