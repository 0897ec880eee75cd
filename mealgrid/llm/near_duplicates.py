"""Near-duplicate documents by weighted MinHash with darts.

A document is a weighted set: its word shingles, each with the number of times it occurs.
Every unit of weight is a region that darts hit, at ranks that depend only on the shingle
and the unit, one for each step of rank on average. A dart also picks one of the
signature's coordinates, and the coordinate keeps its earliest dart. Two documents agree in
a coordinate with a probability equal to their weighted Jaccard similarity. As a document
looks only at the ranks that it needs to fill its coordinates, the work for long documents
hardly grows with the signature.

Coordinates are joined in bands. Documents with an equal signature count as one from there
on. In each band, documents are first linked with two that have the same values, never with
all of them, so a group of copies costs what its size is. One of the two is the document
that meets the most others in its bands: an original is similar to all its edited copies,
while these may be too different from each other. Pairs that share many bands are similar
beyond doubt; others are compared exactly where they would join two groups. Where documents
of a band are still in different groups, all of them are compared across the groups, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mealgrid.llm.cluster import send_small_batches, sent_if_small, ship_package, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares none of these bands in 2 of 100,000 cases.
BANDS, ROWS = 36, 6
COORDINATES = BANDS * ROWS
#: Darts that a document looks at; all but 1 in 150 documents fill every coordinate.
DARTS = int(COORDINATES * (np.log(COORDINATES) + 5))
#: Pairs under the similarity share so many bands in fewer than 1 of 10,000 cases.
SURE_BANDS = 20
#: Documents of a band that are compared with as many others in one step.
BLOCK = 250

#: Characters and darts that are hashed at a time; this bounds a worker's memory.
_TOGETHER = 1 << 19
_COLUMNS = 1 << 12  # shingles that texts of a block are compared by at a time
#: Chance of at most k darts in a unit of weight and rank: Poisson with mean 1.
_POISSON = np.cumsum([np.exp(-1) / float(np.prod(np.arange(1, k + 1))) for k in range(12)])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' units of weight: (row of the text, hash), sorted by row.

    The k-th occurrence of a shingle in a text has a hash of its own. Words are runs of
    ASCII letters and digits and of all other characters beyond ASCII, in lower case. A text
    with fewer than ``SHINGLE_WORDS`` words has one shingle of all of them.
    """
    data = [t.lower().encode("utf-8", "replace") + b" " for t in texts]
    ends = np.cumsum([len(d) for d in data])
    chars = np.frombuffer(b"".join(data), np.uint8)
    inside = np.concatenate([[False], _WORD_BYTE[chars]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # a text ends outside a word
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers, inverse = _powers(_BASE, len(chars)), _powers(pow(_BASE, -1, 1 << 64), len(chars))
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint64(1)) * powers[:-1], out=sums[1:])
    words = mix((sums[last] - sums[first]) * inverse[first])

    row = np.searchsorted(ends, first, "right")
    at = np.arange(len(row))
    begins = at == np.searchsorted(row, row)
    shingle = np.zeros(len(row), np.uint64)
    for k in range(SHINGLE_WORDS):
        there = np.minimum(at + k, len(row) - 1)
        same = (row[there] == row) & (at + k < len(row))
        shingle = mix(shingle * np.uint64(3) + np.where(same, words[there], np.uint64(k)))
    whole = same | begins & ~np.isin(row, row[same])
    row, shingle = row[whole], shingle[whole]

    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    again = np.concatenate([[False], (row[1:] == row[:-1]) & (shingle[1:] == shingle[:-1])])
    at = np.arange(len(row))
    nth = at - np.maximum.accumulate(np.where(again, 0, at))
    return row, mix(shingle + nth.astype(np.uint64))


def signatures(rows: np.ndarray, units: np.ndarray, n: int) -> np.ndarray:
    """Signatures of ``n`` texts from their units of weight, as 32-bit numbers."""
    weight = np.bincount(rows, minlength=n)
    limit = DARTS / np.maximum(weight, 1)  # ranks below it hold enough darts
    steps = np.ceil(limit).astype(np.int64)[rows]
    cell = np.repeat(np.arange(len(units)), steps)
    rank = np.arange(len(cell)) - np.repeat(np.cumsum(steps) - steps, steps)
    seed = mix(units[cell] + rank.astype(np.uint64) * np.uint64(_BASE))
    darts = np.searchsorted(_POISSON, (seed >> np.uint64(11)) * 2.0 ** -53)
    hit = np.repeat(np.arange(len(cell)), darts)
    nth = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(seed[hit] + (nth + 1).astype(np.uint64))
    at = rank[hit] + (dart >> np.uint64(32)) * 2.0 ** -32
    row = rows[cell[hit]]
    near = at < limit[row]
    dart, at, row = dart[near], at[near], row[near]
    place = row * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
    # Rank in the high half, so that the least number is the earliest dart.
    value = (at * (2.0 ** 32 / (DARTS + 1))).astype(np.uint64) << np.uint64(32) | mix(dart) & np.uint64(0xFFFFFFFF)
    best = np.full(n * COORDINATES, np.iinfo(np.uint64).max)
    np.minimum.at(best, place, value)
    return best.astype(np.uint32).reshape(n, COORDINATES)


def _combined(numbers: np.ndarray) -> np.ndarray:
    """One hash for each row of 32-bit numbers."""
    found = np.zeros(len(numbers), np.uint64)
    for column in numbers.T:
        found = mix(found * np.uint64(3) + column)
    return found


def sketch(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, node, bands`` of each row: ``node`` is a hash of the signature."""
    ship_package(documents.sparkSession)
    send_small_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            size = np.cumsum([len(t) + DARTS for t in texts])
            cuts = [0, *(np.flatnonzero(np.diff(size // _TOGETHER)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                found = signatures(*weighted_shingles(texts[a:b]), b - a)
                bands = np.stack([_combined(found[:, k * ROWS:(k + 1) * ROWS]) + np.uint64(k)
                                  for k in range(BANDS)], 1).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[a:b], "text_key": batch.column("text_key")[a:b],
                    "node": pa.array(_combined(found).view(np.int64)),
                    "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, np.int32), bands.ravel())})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _text().alias("text"),
                             F.xxhash64(_text()).alias("text_key"))
    return texts.mapInArrow(run, "doc_id long, text_key long, node long, bands array<long>")


def _text():
    return F.coalesce(F.col("text"), F.lit(""))


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for the nodes of links ``a, b``: equal roots for what is connected.

    Each round hooks every node's neighbours to the least of them, first the larger ones,
    then the smaller; the number of rounds grows with the logarithm of the longest chain.
    """
    edges, before = links.where("a != b").select("a", "b").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = stored(inner.unionByName(least.toDF("a", "b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now


def _between_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links whose ends ``a`` and ``b`` are in different groups."""
    for end in "ab":
        links = (links.join(groups.toDF(end, f"root_{end}"), end, "left")
                 .withColumn(f"g{end}", F.coalesce(f"root_{end}", end)).drop(f"root_{end}"))
    return links.where("ga != gb").drop("ga", "gb")


@F.pandas_udf(DoubleType())
def weighted_similarity(a, b):
    """Weighted Jaccard similarity of the texts' shingles."""
    import pandas as pd

    found = []
    for pair in zip(a, b, strict=True):
        rows, units = weighted_shingles(list(pair))
        split = np.searchsorted(rows, 1)
        shared = len(np.intersect1d(units[:split], units[split:], assume_unique=True))
        found.append(shared / max(1, len(units) - shared))
    return pd.Series(found, dtype="float64")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for each row: the least doc_id of its group of near duplicates.

    Groups are what pairs of similarity ``SIMILARITY`` or more connect. A document without
    near duplicates is a group of its own. Texts without any word, null ones too, count as
    copies of each other. A repeated row is a copy; a null doc_id counts as larger than all
    others. Other columns are ignored.
    """
    sketches = stored(sketch(documents), "sketches")
    banded = sketches.select("node", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = stored(banded.join(shared, "band"), "banded")
    met = F.struct(F.col("met"), F.col("node"))
    ends = (banded.join(banded.groupBy("node").agg(F.sum("members").alias("met")), "node")
            .groupBy("band").agg(F.min(met)["node"].alias("low"), F.max(met)["node"].alias("high")))
    found = banded.join(ends, "band").select("band", "node", F.explode(F.array("low", "high")).alias("end"))
    pairs = (found.where("node != end").select("band", F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b"))
             .groupBy("a", "b").agg(F.count_distinct("band").alias("bands")))
    pairs = stored(pairs, "pairs")
    links = pairs.where(F.col("bands") >= SURE_BANDS).select("a", "b")
    groups = connected(links)

    # First the strongest doubtful link of each node, then what still lies between groups.
    for strongest in (True, False):
        doubtful = _between_groups(pairs.where(F.col("bands") < SURE_BANDS), groups)
        if strongest:
            doubtful = doubtful.groupBy("a").agg(F.max_by("b", "bands").alias("b"))
        doubtful = stored(doubtful.select("a", "b"), "doubtful")
        if not doubtful.isEmpty():
            confirmed = _similar(doubtful, _texts_of(documents, sketches, doubtful))
            groups = connected(groups.toDF("a", "b").unionByName(confirmed))

    # Up to three documents of a band have all been compared with each other by now.
    blocks = stored(_blocks(banded.where("members > 3"), groups), "blocks")
    if not blocks.isEmpty():
        texts = _texts_of(documents, sketches, blocks.select(F.col("node").alias("a"), F.col("node").alias("b")))
        confirmed = (blocks.join(texts, "node").groupBy("band", "x", "y")
                     .applyInPandas(_links_in_block, "a long, b long").distinct())
        groups = connected(groups.toDF("a", "b").unionByName(stored(confirmed, "confirmed")))

    named = sketches.select("doc_id", "node").join(groups, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(least, "root").select("doc_id", "class_id")


def _blocks(banded: DataFrame, groups: DataFrame) -> DataFrame:
    """``band, x, y, node, root``: blocks x and y of a band's nodes, to be compared together.

    Any two nodes of a band that are in different groups meet in one of them. The nodes of
    the band's largest group have blocks of their own, which aren't compared with each other.
    """
    members = (banded.join(groups, "node", "left")
               .select("band", "node", F.coalesce("root", "node").alias("root")))
    sizes = (members.groupBy("band", "root").agg(F.count("*").alias("n"))
             .groupBy("band").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("all"))
             .where(F.col("all") > F.col("main.n"))
             .select("band", F.col("main.root").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("main_blocks"),
                     F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("blocks")))
    in_main, order = F.col("root") == F.col("main"), F.xxhash64("band", "node")
    block = F.when(in_main, F.col("blocks") + F.pmod(order, "main_blocks")).otherwise(F.pmod(order, "blocks"))
    last = F.col("blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks"))
    return (members.join(sizes, "band")
            .select("band", "node", "root", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
            .select("band", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "node", "root"))


def shared_units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each text, and the weight that each two of them share."""
    parts = [weighted_shingles([t])[1] for t in texts]
    weight = np.array([len(p) for p in parts])
    rows = np.repeat(np.arange(len(texts)), weight)
    _, unit, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1  # units of a single text are shared with none
    common = count[unit] > 1
    rows, unit = rows[common], place[unit[common]]
    order = np.argsort(unit, kind="stable")
    rows, unit = rows[order], unit[order]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, int(unit[-1]) + 1 if len(unit) else 0, _COLUMNS):
        a, b = np.searchsorted(unit, [start, start + _COLUMNS])
        has = np.zeros((len(texts), _COLUMNS), np.float32)
        has[rows[a:b], unit[a:b] - start] = 1
        shared += has @ has.T
    return weight, shared


def _links_in_block(block):
    """Links ``a, b`` that connect the block's nodes as all similar pairs of different groups do."""
    import pandas as pd

    nodes, roots = block["node"].to_numpy(), block["root"].to_numpy()
    weight, shared = shared_units(block["text"].tolist())
    similar = shared / np.maximum(1, weight[:, None] + weight - shared) >= SIMILARITY
    a, b = np.nonzero(similar & (roots[:, None] != roots))
    least, before = np.arange(len(nodes)), None
    while not np.array_equal(least, before):
        before = least.copy()
        np.minimum.at(least, a, before[b])
    linked = least != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[least[linked]]})


def _texts_of(documents: DataFrame, sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node, text``: one text for each node of the pairs."""
    nodes = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    keys = stored(sketches.join(nodes, "node").groupBy("node").agg(F.min("text_key").alias("text_key")), "keys")
    texts = documents.select(F.xxhash64(_text()).alias("text_key"), _text().alias("text"))
    return stored(texts.join(sent_if_small(keys), "text_key").dropDuplicates(["node"]).select("node", "text"), "texts")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(weighted_similarity("text_a", "text_b") >= SIMILARITY).select("a", "b")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group: that with the least doc_id.

    Of several rows with this doc_id one stays. Rows without a doc_id can't be named, so
    they all stay.
    """
    groups = stored(near_duplicate_groups(documents).where("doc_id is not null"), "groups")
    copies = stored(groups.where("doc_id != class_id").select("doc_id").distinct(), "copies")
    kept = documents.join(sent_if_small(copies), "doc_id", "left_anti").select(*documents.columns)
    repeated = stored(groups.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1")
                      .select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = sent_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*documents.columns)
