"""Search for benchmark items in documents, also slightly changed ones.

Only windows as long as an item are compared with it. A window that is similar enough to
an item must hold one of a few of the item's word shingles (all but a share of
``1 - SIMILARITY`` of them could be missing), so windows are laid where documents have such
an anchor. Each window gets a SimHash of its shingles. Items of the same length whose
fingerprints differ in at most ``RADIUS`` bits are found through blocks of the fingerprint:
one of ``BLOCKS`` blocks differs in no more than ``FLIPS`` bits, and items are indexed under
all such variants of their blocks. These pairs are compared exactly, by how often each
shingle occurs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.cluster import sent_if_small, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Windows at the least similarity share 8 in 9 shingles with the item, which leaves some 10 of
#: 64 bits different on average, with a standard deviation of 3.
BLOCKS, FLIPS = 8, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
_BLOCK_BITS = 64 // BLOCKS


def words_of(text: Column) -> Column:
    """The text's words in lower case: runs of letters and digits. Null gives none."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """Hashes of all ``SHINGLE_WORDS`` neighbouring words, in order; none for fewer words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(
        w, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))


def numbered(shingles: Column) -> Column:
    """The shingles with repeated ones told apart by their number, so that sets count them all."""
    def number(x: Column, i: Column) -> Column:
        before = F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda y: x == y))
        return F.when(before == 0, x).otherwise(F.xxhash64(x, before))

    return F.when(F.size(F.array_distinct(shingles)) == F.size(shingles), shingles).otherwise(
        F.transform(shingles, number))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists of numbered shingles."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def simhash(hashes: Column) -> Column:
    """64 bits, each set if more than half of the hashes have it set."""
    def bit(k: Column) -> Column:
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, k)) * 2 > F.size(hashes)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda value, k: F.shiftleft(
        value, 1).bitwiseOR(bit(k).cast("long")))


def blocks_of(fingerprint: Column) -> Column:
    """Structs of each block's number and value."""
    mask = F.lit((1 << _BLOCK_BITS) - 1)
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, k * _BLOCK_BITS)
                              .bitwiseAND(mask).alias("value")) for k in range(BLOCKS)))


def index_items(benchmark: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The items with their shingles, the anchors where windows are laid, and the blocks' index."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    items = stored(words.where(F.size("words") >= SHINGLE_WORDS)
                   .select("item_id", F.xxhash64("item_id", "words").alias("item_key"), F.size("words").alias("size"),
                           shingles_of(F.col("words")).alias("in_order"))
                   .withColumn("item_shingles", numbered(F.col("in_order")))
                   .withColumn("item_print", simhash(F.col("item_shingles"))), "items")
    needed = F.floor((1 - SIMILARITY) * F.size("in_order") + 1e-9).cast("int") + 1
    placed = F.transform("in_order", lambda s, i: F.struct(s.alias("shingle"), i.alias("place")))
    anchors = items.select(F.explode(F.slice(F.array_sort(placed), F.lit(1), needed)).alias("a"), "size")
    flips = [sum(1 << bit for bit in bits) for n in range(FLIPS + 1) for bits in combinations(range(_BLOCK_BITS), n)]
    index = (items.select("item_key", "item_print", "size", F.inline(blocks_of(F.col("item_print"))))
             .withColumn("flip", F.explode(F.lit(flips)))
             .select("item_key", "item_print", "size", "block", F.col("value").bitwiseXOR(F.col("flip").cast("long")).alias("value")))
    return items, stored(anchors.select("a.shingle", "a.place", "size").distinct(), "anchors"), stored(index, "index")


def item_sized_windows(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """``doc_id, start, size, shingles, print`` of the windows that anchors lay in documents."""
    texts = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    placed = texts.select("doc_id", "words", F.posexplode(shingles_of(F.col("words"))).alias("at", "shingle"))
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    return (placed.join(sent_if_small(anchors), "shingle")
            .select("doc_id", start.alias("start"), "size", F.slice("words", start + 1, F.col("size")).alias("window"))
            .distinct()
            .select("doc_id", "start", "size", numbered(shingles_of(F.col("window"))).alias("shingles"))
            .withColumn("print", simhash(F.col("shingles"))))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items that documents hold: ``doc_id, item_id, start, similarity``.

    One row for each document and item with a window of similarity ``SIMILARITY`` or more;
    ``start`` is the most similar window's first word, from 0. Case, punctuation and line
    ends don't count. Items with fewer than ``SHINGLE_WORDS`` words, and null or empty texts,
    are never found. Repeated rows and ids are reported once, a null doc_id too. Empty tables
    give no rows. Other columns are ignored.
    """
    items, anchors, index = index_items(benchmark)
    # Stored, so that fingerprints aren't computed anew for each block.
    windows = stored(item_sized_windows(documents, anchors), "windows")
    met = windows.select("*", F.inline(blocks_of(F.col("print")))).join(sent_if_small(index), ["size", "block", "value"])
    differs = F.col("print").bitwiseXOR(F.col("item_print"))
    # Pairs that meet in several blocks count in the first of them.
    within = [F.bit_count(F.shiftrightunsigned(differs, k * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))) <= FLIPS
              for k in range(BLOCKS)]
    first = F.coalesce(*(F.when(w, F.lit(k)) for k, w in enumerate(within)))
    near = met.where((F.bit_count(differs) <= RADIUS) & (F.col("block") == first))
    return (near.select("doc_id", "start", "shingles", "item_key")
            .join(items.select("item_key", "item_id", "item_shingles"), "item_key")
            .withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles")))
            .where(F.col("similarity") >= SIMILARITY)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.similarity"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = stored(find_benchmark_passages(documents, benchmark).select(
        F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return documents.join(found, documents["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
