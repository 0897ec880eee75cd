"""Columns and scripts that stages of the corpus pipeline must leave alone. Texts are made up."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

import corpus_pipeline
from mealgrid.llm import secrets
from mealgrid.llm.cluster import stored
from mealgrid.llm.language import MOST_PHRASES, CrossParser


def test_languages_of_thousands_of_letters_are_known():
    chance = random.Random(2)
    words = [["".join(chr(first + chance.randrange(3000)) for _ in range(chance.randrange(1, 4))) for _ in range(2500)]
             for first in (0x4E00, 0x6000)]

    def text(language: int, n: int) -> str:
        return "".join(chance.choice(words[language][:int(2500 * chance.random()) + 1]) for _ in range(n))

    parser = CrossParser((("one", text(0, 20_000)), ("two", text(1, 20_000))))
    for language, name in enumerate(("one", "two")):
        found = parser.judge([text(language, 300) for _ in range(50)])
        assert [f[0] for f in found] == [name] * 50
        assert max(f[2] for f in found) <= MOST_PHRASES


def test_clashing_columns_keep_their_values(spark, documents):
    # Invented credentials.
    rows = documents((1, "the cat and the dog sat on the mat password = abcdefgh1234"), (2, None), (3, "the dog and the cat"))
    redacted = {r.doc_id: r for r in secrets.redact_secrets(rows).collect()}
    assert redacted[1].text.endswith("[SECRET]") and redacted[2].text is None
    assert all((r.secrets, r.score, r.start, r.node) == ("x", "y", 1, "z") for r in redacted.values())
    labelled = rows.selectExpr("*", "'en' AS lang", "7 AS judged")
    kept = corpus_pipeline.keep_known_languages(spark, labelled, "")
    assert kept.columns == labelled.columns
    assert {r.doc_id: (r.score, r.secrets, r.judged) for r in kept.collect()} == {1: ("y", "x", 7), 3: ("y", "x", 7)}


def test_stored_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    assert len(stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").collect()) == 7
    for _ in range(100):  # Spark removes them in the background
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before
