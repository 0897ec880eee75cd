"""Language of texts by cross-parsing against labelled samples.

A text is cut into phrases, each the longest that occurs anywhere in a language's sample.
Text of the same language needs few phrases, since its words and endings are in the sample.
The language whose sample needs the fewest phrases, weighted by the bits that it takes to
point into the sample, wins. The longest match comes from the sample's suffix automaton, a
table with one step for each character.

Only letters count: case is folded, and anything between letters is one space.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.llm.cluster import send_small_batches, ship_package

#: Characters of all samples together, in equal shares for the languages.
SAMPLE_CHARS = 120_000
#: Texts of a language that its sample is taken from, and characters from each.
SAMPLE_TEXTS, TEXT_CHARS = 200, 1000
#: A text that needs more further phrases than this for each letter isn't in any learned language.
MOST_PHRASES = 0.55
UNKNOWN = "und"

_CLASSES = 64  # of characters: other letters, space, the samples' letters, padding
_OTHER, _SPACE, _PADDING = 0, 1, _CLASSES - 1
_SEGMENT = 512  # characters that are parsed one after the other
_TOGETHER = 1 << 21  # characters that are parsed side by side

_RESULT = "lang_pred string, score double, phrases_per_letter double"


def sample_languages(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Pairs of a language and its sample, from rows with ``text`` and ``lang``.

    The sample joins the starts of up to ``SAMPLE_TEXTS`` texts, picked by a hash of the
    text from all of them. Copies count once. Rows with a null or without a letter are left out.
    """
    texts = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", F.xxhash64("text").alias("order"), F.substring("text", 1, TEXT_CHARS).alias("part"))
             .distinct())
    picked = texts.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "part")))
    rows = (picked.where(F.col("n") <= SAMPLE_TEXTS).groupBy("lang")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "part"))),
                                          lambda x: x["part"]), " ").alias("sample"))
            .orderBy("lang").collect())
    share = SAMPLE_CHARS // max(1, len(rows))
    return tuple((r["lang"], r["sample"][:share]) for r in rows)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Steps from each state by character; state 0 is the start. Every path from it, and no
    other string, occurs in ``codes``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
        last = new
    return steps


class CrossParser:
    """Counts a text's phrases against each sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        letters, counts = np.unique(self._points("".join(text for _, text in samples)), return_counts=True)
        common = [int(c) for c in letters[np.argsort(-counts, kind="stable")] if chr(c).isalpha()]
        self._class = np.full(0x110000, _SPACE, np.uint8)
        self._class[[c for c in range(0x110000) if chr(c).isalpha()]] = _OTHER
        # The commonest letters have a class of their own. Further ones share these classes, so
        # scripts of thousands of letters still match their sample in long phrases.
        own = _PADDING - _SPACE - 1
        for k, c in enumerate(common):
            self._class[c] = _SPACE + 1 + k % own
        tables, self._roots, self.bits = [], [], []
        base = 0
        for _, text in samples:
            table, size = self._table(self._codes(text).tolist(), base)
            tables.append(table)
            self._roots.append(base)
            self.bits.append(np.log2(size + 2))
            base += len(table)
        self._next = np.concatenate(tables) if tables else np.zeros(0, np.int32)

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")

    def _codes(self, text: str) -> np.ndarray:
        codes = self._class[self._points(text)]
        keep = codes != _SPACE
        keep[1:] |= codes[:-1] != _SPACE
        return codes[keep]

    @staticmethod
    def _table(codes: list[int], base: int) -> tuple[np.ndarray, int]:
        """Where each state goes by each class, as places in the joint table. A step that
        starts a new phrase is negative (inverted)."""
        steps = suffix_automaton([c for c in codes if c != _OTHER])
        start = np.full(_CLASSES, base, np.int32)
        for c, state in steps[0].items():
            start[c] = base + state * _CLASSES
        table = np.tile(~start, (len(steps), 1))
        for state, by in enumerate(steps):
            if by:
                table[state, list(by)] = [base + s * _CLASSES for s in by.values()]
        table[:, _PADDING] = base
        return table.ravel(), len(codes)

    def phrases(self, parts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each part (rows) against each sample (columns)."""
        sizes = [-(-len(p) // _SEGMENT) for p in parts]
        grid = np.full((sum(sizes), _SEGMENT), _PADDING, np.uint8)
        at = 0
        for part, n in zip(parts, sizes, strict=True):
            grid[at:at + n].reshape(-1)[:len(part)] = part
            at += n
        states = np.repeat(np.array(self._roots, np.int32)[:, None], len(grid), 1)
        found = np.ones(states.shape, np.int32)  # each segment begins a phrase
        for codes in np.ascontiguousarray(grid.T):
            states = self._next[states + codes]
            new = states < 0
            found += new
            np.invert(states, out=states, where=new)
        ends = np.cumsum([0, *sizes])
        sums = np.cumsum(np.pad(found, ((0, 0), (1, 0))), 1, np.int64)
        return (sums[:, ends[1:]] - sums[:, ends[:-1]]).T

    def judge(self, texts: list[str | None]) -> list[tuple[str, float, float | None]]:
        """Per text: its language, the winner's lead from 0 to 1, and phrases after the first for each letter."""
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        letters = np.zeros(len(texts), np.int64)
        rows: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def parse() -> None:
            if parts:
                np.add.at(total, rows, self.phrases(parts))
            rows.clear()
            parts.clear()

        for row, text in enumerate(texts):
            for at in range(0, len(text or ""), _TOGETHER):
                codes = self._codes(text[at:at + _TOGETHER])
                letters[row] += np.count_nonzero(codes != _SPACE)
                rows.append(row)
                parts.append(codes)
                held += len(codes)
                if held >= _TOGETHER:
                    parse()
                    held = 0
        parse()
        found = []
        for counts, n in zip(total, letters.tolist(), strict=True):
            if not n or not self.languages:
                found.append((UNKNOWN, 0.0, None))
                continue
            cost = counts * self.bits
            best, *others = np.argsort(cost, kind="stable")[:2].tolist()
            lead = 1.0 - cost[best] / cost[others[0]] if others else 1.0
            found.append((self.languages[best], float(lead), float((counts[best] - 1) / n)))
        return found


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``phrases_per_letter``.

    Learns from ``labelled`` (``text, lang``); of ``documents`` only ``text`` is looked at,
    all of it. ``score`` is the winner's lead over the next language, from 0 to 1. A text that
    is null or has no letter gets ``und`` and 0, and so does every text if nothing could be
    learned. Ties go to the language first in alphabetical order. Columns with the names of
    the results are replaced.
    """
    ship_package(documents.sparkSession)
    send_small_batches(documents.sparkSession)
    # Built once, of bounded size; workers let go of it when they turn to other work.
    parser = documents.sparkSession.sparkContext.broadcast(CrossParser(sample_languages(labelled)))
    names = ["lang_pred", "score", "phrases_per_letter"]
    others = documents.drop(*names)

    @F.pandas_udf(_RESULT)
    def judge(texts):
        import pandas as pd

        return pd.DataFrame(parser.value.judge(texts.tolist()), columns=names)

    return others.withColumn("judged", judge("text")).select(*others.columns, "judged.*")


def in_known_language(judged: DataFrame) -> DataFrame:
    """Rows whose text is in one of the learned languages, and not mere noise."""
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("phrases_per_letter") <= MOST_PHRASES))
