"""Documents whose word shingle sets have a Jaccard similarity above a bound, linked exactly.

The overlaps of all documents are the product of the document-by-shingle incidence matrix with
its transpose. Only documents that meet in a first block of columns can be similar. It holds, for each
document, only its rarest shingles: of a set of size n, ``n - ceil(t * n) + 1`` of them, since two
sets of similarity t or more must meet there under any common order of the shingles.

Groups of near copies never become pairs of all with all: documents with equal sets count once,
each document is first compared with one other of its column, and only pairs still in different
components are compared after that. The first round takes each column's most central document, the
one that shares most of its set: copies with a few changes each resemble it more than one another.
For the pairs left at the end, the shingles are counted anew, over the documents that remain: those
found in one component alone can't link it to another and leave their documents less to share.
Documents with the same central one are then gathered into blocks of rows of a bounded size. Two
blocks whose first columns meet are multiplied in one task, which adds up the overlaps and discards
pairs below the bound for their sizes. So a large group whose members are all nearly similar costs
products of blocks and no row for each pair. No pair above the bound is lost by this.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.bits import broadcast_bits, has_bit
from foldwise.llm.components import connected_components
from foldwise.llm.words import mix, shingle_sets
from foldwise.storage import materialize, shuffles_freed

#: Shingles whose hash lies below this share of all hashes are counted over all documents.
COUNTED = 0.45
#: Least and most bits, as powers of two, of an array of shingles that every task holds (1 to 64 MB).
#: In between it has four to eight for each shingle, so that few others seem to be among them.
LOG2_BITS = 23
LOG2_BITS_MOST = 29
#: Powers of two from which a shingle's count makes it more frequent than others.
LEVELS = (1, 2, 4, 6, 8)
#: Documents are compared with one other each, again and again, until a round links less than this
#: share of them; then all remaining pairs are.
LEAST_LINKED = 0.02
#: Shingles and documents in one block of rows, about; a longer document is a block of its own.
BLOCK_SHINGLES = 1 << 17
BLOCK_DOCS = 512
#: Columns multiplied at a time.
COLUMNS = 2048

_BELOW = np.uint64(int(COUNTED * 2**64))


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    return (
        int(np.add.reduce(mix(shingles)).astype(np.int64)),
        int(np.add.reduce(mix(shingles ^ np.uint64(0x5DEECE66D))).astype(np.int64)),
    )


def _counted_shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s[: np.searchsorted(s, _BELOW)] for _, s in shingle_sets(batch.column(0), width)]
            if found:
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], names=["h"])

    return run


def _log2_bits(n: int) -> int:
    return min(LOG2_BITS_MOST, max(LOG2_BITS, (4 * n).bit_length()))


def _frequent(docs: DataFrame, width: int) -> list[Broadcast]:
    """Counted shingles of each level as bits; the first level has all that occur twice.

    An array that is too small for its shingles also has others, which then count as more
    frequent than they are. It never lacks one, so the work it saves shrinks little by little.
    """
    counts = materialize(
        docs.select("text").mapInArrow(_counted_shingles(width), "h long").groupBy("h").count().filter("count > 1"), "shingle-counts"
    )
    level = F.floor(F.log2("count")).cast("int")
    by_level = {r["level"]: r["n"] for r in counts.groupBy(level.alias("level")).agg(F.count("h").alias("n")).collect()}
    sizes = [_log2_bits(sum(n for level, n in by_level.items() if level >= k)) for k in LEVELS]
    return [broadcast_bits(counts.filter(level >= k), F.col("h"), bits) for k, bits in zip(LEVELS, sizes, strict=True)]


def _rare_first(frequent: list[Broadcast], width: int, bound: Fraction):
    """Per document: size and digest of its set, and the shingles of the first block of columns.

    Counted shingles come by level, then those not counted. Those known to occur nowhere else are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, keys = [], [], [], []
            for _, s in shingle_sets(batch.column(1), width):
                n = len(s)
                first = n - -(-n * bound.numerator // bound.denominator) + 1 if n else 0
                counted = int(np.searchsorted(s, _BELOW))
                level = np.full(n, len(frequent) + 1, np.uint8)
                level[:counted] = sum(has_bit(bits.value, s[:counted]).view(np.uint8) for bits in frequent)
                block = np.argsort(level, kind="stable")[:first]
                block = block[level[block] > 0]  # a counted shingle without its bit occurs in no other document
                a, b = _digest(s)
                size.append(n)
                one.append(a)
                two.append(b)
                keys.append(s[block].view(np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (size, one, two)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["doc_id", "n", "one", "two", "keys"],
            )

    return run


def _incidence(rows: np.ndarray, keys: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    """The rows of the incidence matrix, for the sorted shingles ``columns`` only."""
    at = np.minimum(np.searchsorted(columns, keys), len(columns) - 1)
    held = columns[at] == keys
    matrix = np.zeros((n_rows, len(columns)), np.float32)
    matrix[rows[held], at[held]] = 1
    return matrix


def _forest(pairs: np.ndarray) -> list[int]:
    """Places of pairs that join all that ``pairs`` join, without a loop."""
    above: dict[int, int] = {}

    def top(k: int) -> int:
        while (up := above.get(k, k)) != k:
            above[k] = k = above.get(up, up)
        return k

    kept = []
    for i, (x, y) in enumerate(pairs.tolist()):
        x, y = top(x), top(y)
        if x != y:
            above[x] = y
            kept.append(i)
    return kept


def _products(bound: Fraction):
    """Links between documents of two blocks of rows, as many as join their components."""
    t, of = bound.numerator, bound.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = []
                for column in batch.columns[2:]:
                    node, n, component, keys = column[i].values.flatten()
                    rows = np.repeat(np.arange(len(node)), pc.list_value_length(keys).to_numpy())
                    sides.append((node.to_numpy(), n.to_numpy(), component.to_numpy(), rows, keys.flatten().to_numpy()))
                (a, n, ours, rows, keys), (b, other, theirs, others, their_keys) = sides
                overlap = np.zeros((len(a), len(b)), np.int64)
                common = np.intersect1d(keys, their_keys)
                for k in range(0, len(common), COLUMNS):
                    columns = common[k : k + COLUMNS]
                    overlap += (_incidence(rows, keys, columns, len(a)) @ _incidence(others, their_keys, columns, len(b)).T).astype(np.int64)
                x, y = np.nonzero((overlap * (t + of) >= (n[:, None] + other) * t) & (ours[:, None] != theirs))
                links = _forest(np.stack([ours[x], theirs[y]], axis=1))
                yield pa.record_batch([pa.array(a[x[links]]), pa.array(b[y[links]])], names=["a", "b"])

    return run


def _sets(wanted: Broadcast, width: int):
    """Whole shingle sets of the documents whose id may be among ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has_bit(wanted.value, batch.column(1).to_numpy().view(np.uint64))))
            found = [s for _, s in shingle_sets(batch.column(2), width)]
            digests = [_digest(s) for s in found]
            yield pa.record_batch(
                [pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                names=["one", "two", "shingles"],
            )

    return run


def _similar(bound: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(q, p)
                common = int(np.count_nonzero(q[np.minimum(at, len(q) - 1)] == p))
                keep.append(common * bound.denominator >= (len(p) + len(q) - common) * bound.numerator)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (node, n, component, h) for each shingle."""
    for batch in batches:
        for i in range(batch.num_rows):  # one document at a time, since one may be very long
            h = np.frombuffer(batch.column(3)[i].as_buffer(), np.int64)
            same = [pa.repeat(batch.column(k)[i], len(h)) for k in range(3)]
            yield pa.record_batch([*same, pa.array(h)], names=["node", "n", "component", "h"])


def _shared_between(open_: DataFrame, sets: DataFrame, bound: Fraction) -> DataFrame:
    """Documents (node, n, component, keys) of ``open_`` that may be linked to another component.

    ``keys`` are all shingles that other components have too, the rarest first.
    """
    whole = open_.select("node", "n", "component").distinct().join(sets, "node").select("node", "n", "component", "shingles")
    shingles = materialize(whole.mapInArrow(_exploded, "node long, n long, component long, h long"), "open-sets")
    counts = shingles.groupBy("h").agg(F.count("*").alias("count"), F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    return (
        shingles.join(counts.select("h", "count"), "h")
        .groupBy("node", "n", "component")
        .agg(F.sort_array(F.collect_list(F.struct("count", "h"))).getField("h").alias("keys"))
        .filter(F.size("keys") * bound.denominator >= F.col("n") * bound.numerator)
    )


def _links_between(open_: DataFrame, central: DataFrame, bound: Fraction) -> DataFrame:
    """Links (a, b) that join all components with similar documents in ``open_``.

    ``central`` names the document that each was first compared with; those of one group have
    the same and so come into the same few blocks of rows.
    """
    t, of = bound.numerator, bound.denominator
    nodes = materialize(open_.join(central, "node", "left").withColumn("central", F.coalesce("central", "node")), "open-documents")
    parts = F.ceil(F.greatest(F.sum(F.size("keys")) / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS))
    large = nodes.groupBy("central").agg(parts.alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    nodes = nodes.join(large, "central", "left").withColumn("block", F.xxhash64("central", part))
    blocks = materialize(nodes.groupBy("block").agg(F.collect_list(F.struct("node", "n", "component", "keys")).alias("rows")), "row-blocks")

    first = F.slice("keys", 1, (F.size("keys") - F.ceil(F.col("n") * t / of) + 1).cast("int"))
    columns = (
        blocks.select("block", F.explode("rows").alias("row")).select("block", "row.*")
        .select("block", "n", "component", F.size("keys").alias("size"), F.posexplode(first).alias("place", "h"))
        .groupBy("h", "block")
        .agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("size") - F.col("place")).alias("rest"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    )
    columns = materialize(columns, "block-columns")
    x, y = columns.alias("x"), columns.alias("y")
    met = (F.col("x.h") == F.col("y.h")) & (F.col("x.block") <= F.col("y.block"))
    apart = F.least("x.lo", "y.lo") < F.greatest("x.hi", "y.hi")
    fits = (F.col("x.most") * of >= F.col("y.least") * t) & (F.col("y.most") * of >= F.col("x.least") * t)
    # The first shingle in common must leave both documents enough for the overlap.
    reach = F.least("x.rest", "y.rest") * (t + of) >= (F.col("x.least") + F.col("y.least")) * t
    pairs = x.join(y, met & apart & fits & reach).select(F.col("x.block").alias("p"), F.col("y.block").alias("q")).distinct()
    both = pairs.join(blocks.toDF("p", "left"), "p").join(blocks.toDF("q", "right"), "q").select("p", "q", "left", "right")
    return both.mapInArrow(_products(bound), "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, bound: Fraction) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y")
    return both.mapInArrow(_similar(bound), "a long, b long")


def ngram_jaccard_components(docs: DataFrame, width: int = 5, similarity: str = "0.8") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    ``docs`` has doc_id (long) and text (string); other columns are ignored. Words are runs
    without space, tab or line ends, with A-Z as a-z. A text of fewer than ``width`` words has
    its whole word sequence as one shingle; one without words, or null, has none and is linked
    with nothing. Returns one row per row of ``docs``: doc_id, n_shingles (size of the set) and
    component_id, the smallest doc_id that links reach. Rows of equal doc_id and text come out
    alike; a null doc_id counts as larger than any other. An empty table gives an empty result.
    """
    with shuffles_freed(docs.sparkSession):
        return _components(docs, width, Fraction(similarity))


def _components(docs: DataFrame, width: int, bound: Fraction) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = _frequent(docs, width)
    table = materialize(
        docs.mapInArrow(_rare_first(frequent, width, bound), "doc_id long, n long, one long, two long, keys array<long>"), "shingle-keys"
    )
    classes = materialize(
        table.filter("n > 0").groupBy("one", "two", "n").agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys")).withColumn("node", F.monotonically_increasing_id()),
        "shingle-classes",
    )
    column = Window.partitionBy("h")
    met = materialize(
        classes.select("node", "n", F.explode("keys").alias("h"))
        .select("h", "node", "n", F.min("node").over(column).alias("lo"), F.max("node").over(column).alias("hi"))
        .filter("lo < hi")
        .select("h", "node", "n"),
        "shared-shingles",
    )
    nodes = classes.join(met.select("node").distinct(), "node", "left_semi").select("node", "one", "two", "first_id")
    wanted = broadcast_bits(nodes, F.xxhash64("first_id"), 24)
    sets = materialize(
        docs.select("doc_id", F.xxhash64("doc_id").alias("key"), "text")
        .mapInArrow(_sets(wanted, width), "one long, two long, shingles binary")
        .join(nodes, ["one", "two"])
        .groupBy("node")
        .agg(F.any_value("shingles").alias("shingles")),
        "shingle-sets",
    )
    fits = F.least("n", "other") * bound.denominator >= F.greatest("n", "other") * bound.numerator
    central = met.groupBy("node").agg((F.count("*") / F.any_value("n")).alias("shared"))
    open_, links, first, productive = met.join(central, "node").withColumn("component", F.col("node")), None, None, True
    for k in count():
        last_round = not productive
        if not last_round:  # each node with one other of its columns
            order = F.xxhash64("component", F.lit(k)) if k else -F.col("shared")
            pick = F.struct(order.alias("order"), "node", F.col("n").alias("other"), F.col("component").alias("theirs"))
            pairs = (
                open_.withColumn("hub", F.min(pick).over(column))
                .select("node", "n", "component", "hub.other", "hub.theirs", F.col("hub.node").alias("hub"))
                .filter((F.col("component") != F.col("theirs")) & fits)
                .groupBy("node").agg(F.mode("hub").alias("hub"))
            )
            if not k:
                pairs = materialize(pairs, "central-documents")
                first = pairs.select("node", F.col("hub").alias("central"))
            pairs = pairs.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b"))
            similar = _linked(pairs.distinct(), sets, bound)
        else:
            similar = _links_between(_shared_between(open_, sets, bound), first, bound)
        found = materialize(similar, "similar-pairs")
        links = found if links is None else links.union(found)
        component = connected_components(links)
        if last_round:
            break
        productive = found.count() > LEAST_LINKED * open_.select("node").distinct().count()
        named = open_.drop("component").join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
        ends = named.withColumn("lo", F.min("component").over(column)).withColumn("hi", F.max("component").over(column))
        open_ = materialize(ends.filter("lo < hi").drop("lo", "hi"), "open-shingles")
    named = classes.select("node", "one", "two", "n", "first_id").join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(named.join(least, "component").select("one", "two", "n", "component_id"), "components")
    return table.join(named, ["one", "two", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
