"""Search for credentials in texts: known forms, and strings too random to be words.

Everything is a projection over the text column: no shuffle, no Python. Positions are code
points, ends exclusive. Spark's regular expressions return matches without their places,
so a text is split at the matches as well, and the places follow from the lengths of the
parts in between.

Known forms are assignments to names like ``password``, access key ids and long
hexadecimal strings. Beyond these, a window of fixed width slides over every other long
run of token characters. The Shannon entropy of the characters in the window follows from
their counts, which change by one character in and one out at each step. A run is reported
where a window's entropy reaches the threshold of the run's character class, unless the run
is on the allow-list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed where two spans start together.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
_ASSIGNED_CHARS = 8
_ACCESS = "AKIA[A-Z0-9]{12,}"
_HEX = "[0-9a-f]{32,}"

#: Width of the sliding window in characters; shorter runs aren't judged.
WINDOW = 20
_RUN = f"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Character classes by pattern, with the bits a character from which on a window counts as
#: random; the first that fits a run holds. Fewer than 1 in 100 windows of random characters of
#: the class lie below. Only letters that look like words have a higher limit: random lower-case
#: letters can't be told from long words this way, and most of them are missed.
CLASSES = (
    ("^[0-9+/_=-]+$", math.inf),  # numbers, dates and rules
    ("^[0-9a-fA-F-]+$", 2.85),
    ("^[A-Za-z]?[a-z]*([A-Z][a-z]{2,})*$", 4.15),  # words, also joined as in camelCase
    ("^[A-Za-z+/_=-]+$", 3.5),
    ("^([A-Z0-9+/_=-]+|[a-z0-9+/_=-]+)$", 3.3),
    ("", 3.55),
)

#: Runs that are harmless however they look: UUIDs, paths and slugs of words and numbers, words
#: with a number at their end, digests that follow their algorithm's name, and documentation's
#: examples.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    "|^[/_=+-]*([A-Za-z]+[0-9]{0,4}|[0-9]+)([/_=+-]+([A-Za-z]+[0-9]{0,4}|[0-9]+))+[/_=+-]*$"
    "|^[A-Za-z]?[a-z]+[0-9]{1,8}$"
    "|^(md5|sha1|sha256|sha512)[-=]|(?i:example)"
)

_SPANS = "array<struct<start: bigint, kind: int, end: bigint>>"


def _spans(text: Column, pattern: str, kind: str, keep) -> Column:
    """Spans of the matches of ``pattern`` that ``keep`` accepts, in order."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
                         lambda match, gap: F.struct(
                             F.length(gap).cast("long").alias("gap"),
                             F.length(match).cast("long").alias("size"), keep(match).alias("kept")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + match["size"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(match["kept"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return (F.when(text.rlike(pattern), F.aggregate(matches, start, step, lambda state: state["spans"]))
            .otherwise(F.array().cast(_SPANS)))


def window_entropy(run: Column, width: int = WINDOW) -> Column:
    """Largest entropy, in bits a character, of ``width`` neighbouring characters of a run.

    With counts c it is log2(width) - sum(c log2 c) / width. One pass keeps the counts and
    that sum, and changes both for the character that enters the window and the one that
    leaves it. Shorter runs give null.
    """
    parts = F.lit([0.0] + [c * math.log2(c) for c in range(1, width + 2)])
    chars = F.slice(F.split(run, "", -1), 1, F.length(run))
    entering = F.transform(chars, lambda c: F.position(c, F.lit(_ALPHABET)))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), width), entering), 1, F.length(run))
    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(None).cast("double").alias("least"))

    def step(state: Column, change: Column) -> Column:
        enters, leaves = change["enters"], change["leaves"]
        more, fewer = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(
            F.get(parts, more + 1) - F.get(parts, more)
            + F.when(leaves > 0, F.get(parts, fewer - 1) - F.get(parts, fewer)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int")
                             - ((k == leaves) & (leaves > 0)).cast("int"))
        seen = state["seen"] + 1
        return F.struct(counts.alias("counts"), total.alias("sum"), seen.alias("seen"),
                        F.when(seen >= width, F.least(state["least"], total)).alias("least"))

    changes = F.zip_with(entering, leaving,
                         lambda a, b: F.struct(a.alias("enters"), b.alias("leaves")))
    return F.aggregate(changes, start, step, lambda state: math.log2(width) - state["least"] / width)


def _is_random(run: Column) -> Column:
    """Whether a run has a random window; false for what only shields a known form."""
    known = run.rlike(f"^({_ASSIGN}|{_ACCESS}|{_HEX})$")
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(run.rlike(pattern), F.lit(bits)).otherwise(threshold)
    return F.when(known | run.rlike(ALLOWED) | (threshold > math.log2(WINDOW)), False).otherwise(
        window_entropy(run) >= threshold)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with ``secrets``: an array of structs of start, kind and end.

    ``kind`` is an index into ``KINDS``; spans are sorted by start, then kind. Spans of
    different kinds may overlap, those of one kind don't. Null and empty texts have none.
    Repeated rows are searched each time; an empty table gives no rows.
    A column ``secrets`` that was there is replaced; others stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, _ASSIGN, 2)) >= _ASSIGNED_CHARS

    spans = F.concat(
        _spans(text, _ASSIGN, "assign", long_value),
        _spans(text, _ACCESS, "access", lambda match: F.lit(True)),
        _spans(text, _HEX, "hex", lambda match: F.lit(True)),
        # Known forms come first in the pattern, so that their characters aren't judged again.
        _spans(text, f"{_ASSIGN}|{_ACCESS}|{_HEX}|{_RUN}", "entropy", _is_random),
    )
    return documents.withColumn("secrets", F.array_sort(spans))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    name = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mark``; overlaps by one.

    Texts without secrets, null ones too, stay as they are, and so do other
    columns, but for ``n_chars``, which follows the text.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def part(begin: Column, end: Column) -> Column:
        return F.substr(text, (begin + 1).cast("int"), (end - begin).cast("int"))

    def step(state: Column, span: Column) -> Column:
        at = state["at"]
        marked = F.when(span["start"] >= at, F.concat(state["done"], part(at, span["start"]), F.lit(mark)))
        return F.struct(F.greatest(at, span["end"]).alias("at"),
                        marked.otherwise(state["done"]).alias("done"))

    clean = F.aggregate("secrets", start, step, lambda s: F.concat(
        s["done"], part(s["at"], F.length(text).cast("long"))))
    # Other columns travel in one, so that none of them can clash with what is found.
    found = find_secrets(documents.select("text", F.struct("*").alias("row")))
    redacted = found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(text))
    changed = {"text": text, "n_chars": F.coalesce(F.length("text").cast("long"), F.col("row")["n_chars"])
               if "n_chars" in documents.columns else None}
    return redacted.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
