"""Fingerprints of texts from the terms that tell documents apart (I-Match).

Very frequent terms say little about a text, and very rare ones are often its typing
errors. What stays between the two is the lexicon. A text is reduced to its distinct
lexicon terms, which are sorted and hashed: once for each of several random parts of the
lexicon, of different sizes. A small change leaves the hashes of those parts as they were
that hold none of the changed terms, so the share of equal hashes says how alike two texts
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.cluster import sent_if_small, stored

#: Shares of documents that a lexicon term occurs in, at least and at most. The least share
#: bounds the lexicon: it has no more terms than an average document has, divided by it.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
#: One hash for each part of the lexicon; part k has one in 2**(4 + k % SIZES) terms, so that
#: short texts and long ones each have parts with a few of their terms.
PARTS, SIZES = 36, 6
_DIGITS = 8
NO_TERMS = "-" * _DIGITS


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def learn_lexicon(texts: DataFrame) -> DataFrame:
    """``term`` hashes with a document frequency inside the band, counted over all ``text``."""
    n = texts.count()
    counts = (texts.select(F.explode(_terms(F.col("text"))).alias("word")).where("word != ''")
              .groupBy(F.xxhash64("word").alias("term")).count())
    return stored(counts.where(F.col("count").between(LEAST_SHARE * n, MOST_SHARE * n)).select("term"), "lexicon")


def text_key(text: Column) -> Column:
    """What texts are told apart by; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``texts`` with ``text_key`` and ``fingerprint`` in place of ``text``; equal rows become one.

    A fingerprint has ``PARTS`` hashes of ``_DIGITS`` hexadecimal digits, or as many dashes for
    a part without any of the text's terms. Where no part has any, all of them get the hash of
    the text's terms or, without terms, of the text itself; null counts as empty. Rows that are
    already dealt out by some of the other columns stay where they are.
    """
    others = [c for c in texts.columns if c not in ("text", "text_key", "fingerprint")]
    # The empty word is no term: it keeps the texts that have none.
    words = F.array_union(_terms(F.coalesce("text", F.lit(""))), F.array(F.lit("")))
    kept = lexicon.select(F.col("term").alias("_term")).union(lexicon.sparkSession.range(1).select(F.xxhash64(F.lit(""))))
    found = (texts.select(*others, text_key(F.col("text")).alias("text_key"), F.explode(words).alias("_word"))
             .withColumn("_term", F.xxhash64("_word")).join(sent_if_small(kept), "_term"))
    terms = found.groupBy(*others, "text_key").agg(
        F.array_sort(F.collect_set(F.when(F.col("_word") != "", F.col("_term")))).alias("_terms"))

    def part(k: Column) -> Column:
        mask = F.get(F.lit([(16 << size) - 1 for size in range(SIZES)]), k % SIZES)
        return F.filter("_terms", lambda t: F.xxhash64(t, k).bitwiseAND(mask) == 0)

    parts = F.transform(F.transform(F.lit(list(range(PARTS))), part), lambda chosen: F.when(
        F.size(chosen) == 0, NO_TERMS).otherwise(_digits(F.xxhash64(chosen))))
    alone = F.when(F.size("_terms") == 0, F.col("text_key")).otherwise(F.xxhash64("_terms"))
    found = terms.select("*", F.array_join(parts, "").alias("fingerprint"))
    return found.withColumn("fingerprint", F.when(
        F.col("fingerprint") == NO_TERMS * PARTS, F.repeat(_digits(alone), PARTS)).otherwise(
        F.col("fingerprint"))).drop("_terms")


def _digits(number: Column) -> Column:
    return F.lpad(F.hex(number.bitwiseAND(F.lit((1 << 4 * _DIGITS) - 1))), _DIGITS, "0")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, from 0 to 1, among the parts that either text has terms of."""
    def pieces(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)),
                           lambda k: F.substr(x, k * _DIGITS + 1, F.lit(_DIGITS)))

    pairs = F.arrays_zip(pieces(a).alias("a"), pieces(b).alias("b"))
    some = F.filter(pairs, lambda p: (p["a"] != NO_TERMS) | (p["b"] != NO_TERMS))
    equal = F.filter(some, lambda p: p["a"] == p["b"])
    return F.when(a == b, 1.0).otherwise(F.size(equal) / F.greatest(F.size(some), F.lit(1)))
