"""Near-duplicate documents: circulant MinHash proposes, exact Jaccard similarity confirms.

Every document is the set of its distinct word shingles. Two permutations give
all coordinates of its signature: the first scatters the shingles, the second
ranks them, and shifting the second by one place gives the next coordinate.
Documents that agree on a whole band of coordinates are compared on their full
sets, and confirmed links join them into groups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakeshore.llm.common import connected, free_name, sieve, stored, worker_state

# Two documents with 85 % of their shingles in common agree on all 8 rows of at least one of 40
# bands with probability 1 - (1 - 0.85 ** 8) ** 40, which is 0.999997.
BANDS, ROWS = 40, 8
UNIVERSE = 1 << 20
# Comparing all pairs of this many blocks costs about as much as comparing the documents of each band.
WIDE = 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and every window of the ranking one as a row of coordinates."""
    rng = np.random.default_rng(1)
    scatter, rank = rng.permutation(UNIVERSE), rng.permutation(UNIVERSE).astype(np.int32)
    wrapped = np.concatenate([rank, rank[:BANDS * ROWS - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(wrapped, BANDS * ROWS)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; a text without
    words has none.
    """
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(words) - size + 1 + i]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature of a non-empty shingle set."""
    scatter, windows = worker_state("circulant permutations", _permutations)
    places = scatter[(shingles >> np.uint64(44)).astype(np.int64)]
    signature = np.full(BANDS * ROWS, UNIVERSE, np.int32)
    for i in range(0, len(places), 2048):
        np.minimum(signature, windows[places[i:i + 2048]].min(0), out=signature)
    # Row r of band b is coordinate r * BANDS + b, so that a band's coordinates lie far apart.
    mixed = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signature.reshape(ROWS, BANDS).astype(np.uint64):
        mixed = (mixed ^ row) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets between which there is a path of confirmed links.

    Starts at any set, compares it with every set not reached yet, and goes on
    from those it reaches. Only sets of a size that can match are compared, so a
    group of close copies costs little more than one comparison for each.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    cuts = np.cumsum([0] + [len(s) for s in sets])
    own = [ids[cuts[i]:cuts[i + 1]] for i in order]
    left = np.arange(len(sets))
    sizes = np.array([len(s) for s in own])
    flat, starts = np.concatenate(own), np.concatenate([[0], np.cumsum(sizes)])
    mark, links = np.zeros(len(ids), bool), []
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            flat, starts = flat[starts[1]:], starts[1:] - starts[1]
        at = queue.pop()
        low, high = np.searchsorted(sizes[left], [-(-sizes[at] * percent // 100), sizes[at] * 100 // percent + 1])
        if low >= high:
            continue
        mark[own[at]] = True
        shared = np.add.reduceat(mark[flat[starts[low]:starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
        mark[own[at]] = False
        found = low + np.flatnonzero(100 * shared >= percent * (sizes[at] + sizes[left[low:high]] - shared))
        if len(found):
            links += [(int(order[at]), int(order[i])) for i in left[found]]
            queue += left[found].tolist()
            left = np.delete(left, found)
            flat = np.concatenate([own[i] for i in left]) if len(left) else flat[:0]
            starts = np.concatenate([[0], np.cumsum(sizes[left])])
    return links


def group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80,
          task_shingles: int = 1_000_000) -> DataFrame:
    """Put each document with all documents it is linked to, directly or through others.

    Two documents are linked when their sets share at least ``percent`` % of their
    union. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable) and ``kept`` (the document has that id), one row for each row.

    Texts that are NULL or have no word are linked with nothing. A NULL id is
    never the smallest; rows of a group without any id get a NULL component and
    are kept. Repeated rows get equal results.

    Equal sets are one node of the graph, so thousands of exact copies cost as
    much as one. Candidates first form clusters by shared bands. A cluster with
    more than ``task_shingles`` shingles is cut into blocks, and each pair of
    blocks is a task of its own. In a cluster of more than ``WIDE`` blocks, such as
    pages of one template, only documents that share a band are compared.
    """
    @F.arrow_udf("struct<n:long,node:binary,bands:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        import hashlib
        rows = []
        for one in texts.to_pylist():
            found = shingle_set(one, shingle)
            rows.append({"n": len(found), "node": hashlib.md5(found).digest() if len(found) else None,
                         "bands": bands(found) if len(found) else None})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("node", pa.binary()), ("bands", pa.list_(pa.int64()))]))

    base = docs.select(F.col(doc_id).alias("doc"), F.unhex(F.md5(F.col(text).cast("binary"))).alias("copy"),
                       sketch(F.col(text)).alias("s"))
    sketches = stored(base.select("doc", "copy", "s.*"), "sketches")
    nodes = sketches.filter("n > 0").groupBy("node").agg(
        F.min(F.struct(F.col("doc").isNull(), "doc", "copy")).alias("first"), F.first("bands").alias("bands"),
        F.first("n").alias("n"))
    nodes = stored(nodes.select("node", F.col("first.doc").alias("first_doc"), F.col("first.copy").alias("copy"),
                                "bands", "n"), "nodes")
    banded = nodes.select("node", F.explode(shared_bands(nodes)("bands")).alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    centres = stored(centres.filter("centre != last").select("band", "centre"), "centres")
    near = stored(banded.join(centres, "band"), "near")
    clusters = connected(near.select(F.col("node").alias("a"), F.col("centre").alias("b")))
    links = confirmed_links(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")), nodes, near, clusters,
                            shingle, percent, task_shingles)
    roots = connected(links)
    placed = nodes.join(roots, nodes["node"] == roots["id"], "left").select(
        "node", F.coalesce("root", "node").alias("root"), "first_doc")
    smallest = stored(placed.groupBy("root").agg(F.min("first_doc").alias("component_id")), "smallest")
    placed = placed.join(smallest, "root").select("node", "component_id")
    return (sketches.join(placed, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("component_id")))
            .select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), "component_id",
                    F.col("doc").eqNullSafe(F.col("component_id")).alias("kept")))


def shared_bands(nodes: DataFrame) -> Callable[[str], Column]:
    """A function that keeps of each node's bands those that other nodes have too, and a few others.

    Most bands belong to one node alone. Only their hashes are shuffled, once and without the nodes.
    """
    bands_of = nodes.select(F.explode("bands").alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("nodes"))
    passes = sieve(stored(bands_of.filter("nodes > 1").select("band"), "shared"), "band")

    @F.arrow_udf("array<long>")
    def keep(found: pa.Array) -> pa.Array:
        values = found.flatten().to_numpy()
        kept = passes(values)
        ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(found.value_lengths().fill_null(0).to_numpy())])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[kept], pa.int64()))

    return keep


def in_blocks(members: DataFrame, task_shingles: int) -> DataFrame:
    """Add the number of ``blocks`` of each row's ``cluster`` and the ``block`` that its node is in."""
    sizes = stored(members.groupBy("cluster").agg(F.ceil(F.sum("n") / task_shingles).cast("int").alias("blocks")), "sizes")
    return members.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))


def confirmed_links(docs: DataFrame, nodes: DataFrame, near: DataFrame, clusters: DataFrame, shingle: int, percent: int,
                    task_shingles: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes that exact comparison confirms inside each cluster.

    ``near`` has the bands that several nodes share. They take the place of a cluster of more than ``WIDE`` blocks;
    of bands with the same nodes, one is enough.
    """
    ids = clusters.union(clusters.select("root", "root").distinct())
    members = stored(nodes.join(ids, nodes["node"] == F.col("id")).select(
        "node", "first_doc", "copy", "n", F.col("root").alias("cluster")), "members")
    whole = stored(in_blocks(members, task_shingles), "blocks")
    # Often there are none. As they are stored first, Spark knows that and leaves all bands where they are.
    many = stored(whole.filter(F.col("blocks") > WIDE).select("node", "copy", "n"), "many")
    wide = near.join(many, "node")
    held = wide.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"))
    bands_kept = stored(held.groupBy("size", "sum").agg(F.min("band").alias("band")).select("band"), "bands")
    shared = wide.join(bands_kept, "band").select("node", "copy", "n", F.col("band").cast("string").cast("binary").alias("cluster"))
    place = ["copy", "node", "cluster", "blocks", "block"]
    places = whole.filter(F.col("blocks") <= WIDE).select(place).union(in_blocks(shared, task_shingles).select(place))
    # With one block, this is the pair (0, 0) alone.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    # Most documents are like no other, and of exact copies the first is enough; all other texts stay where they are.
    passes = sieve(members.select(F.xxhash64("first_doc", "copy").alias("hash")), "hash")

    @F.arrow_udf("boolean")
    def may_match(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(hashes.to_numpy()))

    texts = docs.withColumn("copy", F.unhex(F.md5(F.col("text").cast("binary")))).filter(may_match(F.xxhash64("doc", "copy")))
    # Rows that repeat both id and text are one text here. The join needs no other shuffle than this grouping.
    texts = texts.groupBy("copy").agg(F.first("text").alias("text"))
    tasks = texts.join(places, "copy").select("cluster", "node", "text", F.explode(pairs).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        rows = dict(zip(table["node"].to_pylist(), table["text"].to_pylist()))
        names = list(rows)
        found = spanning_links([shingle_set(t, shingle) for t in rows.values()], percent)
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.binary()),
                         "b": pa.array([names[j] for _, j in found], pa.binary())})

    return tasks.groupBy("cluster", "pair").applyInArrow(compare, "a binary, b binary")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group, exactly one row with the smallest id stays.

    A row without an id stays only if no row of its group has one. Rows are told apart
    by a number of their own, so repeated rows and rows without an id are copies like others.
    """
    row = free_name(docs, "_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(row).alias("row"))
    kept = group(numbered.select(key.alias("key"), F.col(text).alias("text")), "key", "text").filter("kept")
    return numbered.join(kept.select(F.col("key.row").alias(row)), row, "left_semi").select(docs.columns)
