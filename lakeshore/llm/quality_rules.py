"""Quality rules: counts of words, symbols and repetition, and compression ratios.

Text that says the same thing again compresses too well, and random characters
hardly compress. Both are judged on the whole text and on chunks of fixed
size, with limits for the length, since longer texts compress better. The last
chunk ends with the text and may overlap the one before, so every byte is in one.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
CHUNK = 4096
# Up to so many bytes: the least and greatest part of its size that a whole text may compress to. The greatest ones lie
# just above what prose in 130 languages reaches. Random letters stay below them up to about 1500 bytes.
BANDS = ((500, 0.30, 0.80), (1000, 0.25, 0.74), (1500, 0.20, 0.65), (2000, 0.20, 0.60), (4000, 0.15, 0.58), (6000, 0.15, 0.545),
         (8000, 0.15, 0.515), (16000, 0.10, 0.495), (32000, 0.10, 0.47), (float("inf"), 0.08, 0.45))
CHUNK_LIMITS = (0.12, 0.56)
# Chinese, Japanese and Korean say more with each byte. Where a quarter of the bytes are theirs, texts may compress less.
DENSE, DENSE_BYTES, DENSE_SLACK = bytes(range(0xE3, 0xEE)), 0.25, 0.15
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text: str) -> dict[str, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return {"n_words": len(words), "word_chars": len(text) - (len(data) - len(data.translate(None, SPACE))),
            "n_symbols": len(data) - len(data.translate(None, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated}


def ratios(data: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Compressed part of the whole text, and the least and greatest one of the chunks that cover it."""
    if not data:
        return 1.0, 1.0, 1.0
    whole = len(packer.compress(data)) / len(data)
    starts = [*range(0, len(data) - CHUNK, CHUNK), len(data) - CHUNK] if len(data) >= CHUNK else []
    chunks = [len(packer.compress(data[i:i + CHUNK])) / CHUNK for i in starts]
    return whole, min(chunks, default=whole), max(chunks, default=whole)


def judge(docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """Add a struct with the counts, the ratios, ``base_failed`` and ``kept`` for each whole text.

    Texts of fewer than 50 words, or with more than half of their words in
    repeated runs of three, fail. The others are kept if the whole text and all
    chunks compress within the limits. NULL and empty texts fail.
    """
    kinds = [(c, pa.int64()) for c in COUNTS] + [(c, pa.float64()) for c in ("ratio", "least_chunk", "most_chunk", "dense")]

    @F.arrow_udf(", ".join(f"{c}:{'long' if t == pa.int64() else 'double'}" for c, t in kinds).join(("struct<", ">")))
    def measure(texts: pa.Array) -> pa.Array:
        packer, rows = zstandard.ZstdCompressor(level=3), []
        for one in texts:
            value = one.as_py() or ""
            data = value.encode()
            # Each such character has three bytes, the first of which tells it.
            dense = 3 * (len(data) - len(data.translate(None, DENSE))) / max(len(data), 1)
            rows.append(counts(value) | dict(zip(("ratio", "least_chunk", "most_chunk"), ratios(data, packer))) | {"dense": dense})
        return pa.array(rows, pa.struct(kinds))

    size = F.octet_length(F.coalesce(F.col(text), F.lit("")))
    measured = docs.withColumn(name, measure(F.col(text)))
    q = F.col(name)
    base_failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    slack = F.when(q["dense"] >= DENSE_BYTES, DENSE_SLACK).otherwise(0.0)
    inside = F.coalesce(*[F.when(size <= most, q["ratio"].between(F.lit(low), high + slack)) for most, low, high in BANDS])
    inside &= (q["least_chunk"] >= CHUNK_LIMITS[0]) & ((size < CHUNK) | (q["most_chunk"] <= CHUNK_LIMITS[1] + slack))
    return measured.withColumn(name, q.withField("base_failed", base_failed).withField("kept", ~base_failed & inside))
