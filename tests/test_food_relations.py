"""Foods of the same meals, foods with like names, and missing nutrients. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mealgrid import jobs
from mealgrid.operators.missing_nutrients import ESTIMATED, missing_nutrient_estimates
from mealgrid.operators import name_matches
from mealgrid.operators.name_matches import probable_catalog_matches
from mealgrid.sources.food_files import CANONICAL
from mealgrid.sources.tables import read_table


def similar(a: str, b: str) -> float:
    # Names here have no combining marks, so runs of word characters are their words.
    one, two = (set(re.findall(r"[^\W_]+", name.lower())) for name in (a, b))
    return len(one & two) / len(one | two) if one and two else 0.0


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_name_matches_equal_brute_force(spark, sf001, least):
    foods = read_table(spark, sf001, "food_items").select("food_id", "food_name").unionByName(spark.createDataFrame(
        [(900_001, "Bread (rye) 7B"), (900_002, "soup"), (900_003, "Hot-Soup"), (900_004, "!?"), (900_005, "soup SOUP")],
        "food_id long, food_name string"))
    catalog = [tuple(r) for r in foods.collect()]
    names = ["Rye bread, raw", "Soup!", "hot tea", "soup hot", "--", "nothing like it", "Soup!", *[
        " ".join(reversed(n.split()[:5])) for _, n in catalog[::7]]]
    expected = {}
    for name in names:
        score, food = max(((similar(name, n), -i) for i, n in catalog))
        if score >= least:
            expected[name] = (-food, score)
    files = spark.createDataFrame([(n,) for n in names], "food_name string")
    found = probable_catalog_matches(files, foods, least).collect()
    assert len(found) == len(expected)
    assert {r.file_food_name: (r.food_id, r.similarity) for r in found} == expected
    assert all((r.food_id, r.food_name) in catalog for r in found)



@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_names_of_common_words_match_as_in_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(name_matches, "RARE_USES", 2)
    kinds, ways, makers = ["rye bread", "soup", "oat milk", "plum"], ["raw", "baked", "low fat"], ["Hill", "Mill", "Dale"]
    plain = [f"{k} {w} {m}" for k in kinds for w in ways for m in makers]
    catalog = [(i, f"{n} C{i % 20}" if i % 3 else n) for i, n in enumerate(plain * 2, 1)]
    names = [*(f"{n} F{i}" for i, n in enumerate(plain[::2])), *(f"{n} C{i}" for i, n in enumerate(plain[1::4])),
             "bread soup plum", "raw", "fat plum", "Mill milk F1 F2"]
    expected = {}
    for name in names:
        score, food = max((similar(name, n), -i) for i, n in catalog)
        if score >= least:
            expected[name] = (-food, score)
    found = probable_catalog_matches(spark.createDataFrame([(n,) for n in names], "food_name string"),
                                     spark.createDataFrame(catalog, "food_id long, food_name string"), least).collect()
    assert {r.file_food_name: (r.food_id, r.similarity) for r in found} == expected


def test_missing_nutrients_follow_from_the_energy(spark):
    def row(line, calories, protein, carbs, fat):
        cells = {"calories": calories, "protein": protein, "carbs": carbs, "fat": fat}
        return ("f", line, *[cells.get(c) for c in CANONICAL])

    rows = [row(1, "170", "10", "10", "10"), row(2, None, "1", "2", "3"), row(3, "100", "n/a", "5", " 4 "), row(4, "10", "5", "5", "-"),
            row(5, "1e99", "inf", "", "0"), row(10, "99", "10", "10", "10"), row(6, "x", None, "", "?")]
    raw = spark.createDataFrame(rows, "source_file string, line_no long, " + ", ".join(f"{c} string" for c in CANONICAL))
    found = {(r.line_no, r.nutrient): (r.estimate, r.held_out) for r in missing_nutrient_estimates(raw).collect()}
    assert found.pop((2, "calories")) == (Decimal(39), False)
    assert found.pop((3, "protein")) == (Decimal(11), False)
    assert found.pop((4, "fat")) == (Decimal(0), False)
    assert found.pop((10, "calories")) == (Decimal(170), True)
    assert {k for k in found if k[0] == 10} == {(10, n) for n in ESTIMATED[1:]}
    assert {k for k in found if k[0] < 10} == {(5, "carbs"), *((6, n) for n in ESTIMATED)}
    assert all(e is not None and e >= 0 for e, _ in found.values())


def test_estimates_halve_the_error_of_the_median(spark, sf01):
    estimates = jobs.run_missing_nutrient_estimates(spark, sf01).where("held_out")
    cells = jobs.run_coerce_nutrients(spark, sf01).unpivot(["source_file", "line_no"], ESTIMATED, "nutrient", "cell")
    rows = estimates.join(cells, ["source_file", "line_no", "nutrient"]).select(
        "nutrient", F.col("cell").cast("double"), F.col("estimate").cast("double")).collect()
    for nutrient in ESTIMATED:
        pairs = [(r.cell, r.estimate) for r in rows if r.nutrient == nutrient]
        median = statistics.median(c for c, _ in pairs)
        error, plain = (statistics.median(abs(c - e) for c, e in p) for p in (pairs, [(c, median) for c, _ in pairs]))
        assert len(pairs) >= 50 and error <= plain / 2, nutrient
