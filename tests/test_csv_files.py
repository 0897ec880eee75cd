"""Food CSV files read in many splits. The foods are made up for the tests."""

from __future__ import annotations

import pytest

from mealgrid import jobs
from mealgrid.sources.csv_records import read_csv_records
from mealgrid.sources.food_files import read_food_csvs
from mealgrid.sources.tables import read_table

FIRST = '''food,caloric_value,fat,saturated_fats,carbohydrates,sugars,protein,dietary_fiber,nutrition_density
"Bean ""XL"" soup",100,1,0,20,2,5,4,30
"Long
name, with
three lines",200,2,0,10,1,6,3,20
,50,1,1,1,1,1,1,1
Apple,"1,200",x,0,14,10,0.3,2.4,10
'''
SECOND = '''PROTEIN,Name,Calories,Serving_note\r\n3,Milk,60,"a glass
of ""200"" ml"\r\n\r\n9,Apple,1,later\r\n'''


@pytest.fixture
def folders(tmp_path):
    for path, text in (("a/drop_001/FOOD-DATA-GROUP1.csv", FIRST), ("b/drop 002+/FOOD-DATA-GROUP4.csv", SECOND),
                       ("a/drop_001/FOOD-DATA-GROUP9.csv", "food\nNever\n"), ("a/notes.csv", "food\nNever\n")):
        file = tmp_path / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    return [str(tmp_path / "a"), str(tmp_path / "b")]


@pytest.fixture(params=["128m", "7b", "40b"])
def split_size(spark, request):
    """Whole files, and splits so small that nearly every line has its own."""
    names = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_do_not_depend_on_splits(spark, folders, split_size):
    rows = {(r.source_file, r.line_no): r for r in read_food_csvs(spark, folders).collect()}
    first, second = "drop_001/FOOD-DATA-GROUP1.csv", "drop 002+/FOOD-DATA-GROUP4.csv"
    assert sorted(f for f, _ in rows) == [second] * 2 + [first] * 4
    names = [rows[k].food_name for k in sorted(rows)]
    assert names == ["Milk", "Apple", 'Bean "XL" soup', "Long\nname, with\nthree lines", None, "Apple"]
    assert rows[first, 5].calories == "1,200" and rows[first, 2].nutrition_density == "30"
    milk = rows[min(k for k in rows if k[0] == second)]
    assert (milk.protein, milk.calories, milk.fat) == ("3", "60", None)


def test_many_records_with_line_breaks(spark, tmp_path, split_size):
    rows = [(str(k), "line\n" * (k % 4) + '"' * (k % 3)) for k in range(150)]
    text = "".join(f'{a},"{b.replace(chr(34), chr(34) * 2)}"\n' for a, b in [("no", "text"), *rows])
    (tmp_path / "x.csv").write_text(text)
    found = read_csv_records(spark, str(tmp_path), "*.csv").orderBy("record_no").collect()
    assert [(r.record_no, *(c or "" for c in r.cells)) for r in found[1:]] == [(k + 2, *r) for k, r in enumerate(rows)]


def test_foods_are_appended_once(spark, folders, sf001, tmp_path):
    foods = read_table(spark, sf001, "food_items")
    last = foods.agg({"food_id": "max"}).first()[0]
    standing = str(tmp_path / "catalog")
    rows = jobs.load_food_csvs(spark, folders, foods, standing, "monday").orderBy("food_id").collect()
    assert [(r.food_id - last, r.food_name, int(r.calories)) for r in rows] == [
        (1, "Milk", 60), (2, "Apple", 1), (3, 'Bean "XL" soup', 100), (4, "Long\nname, with\nthree lines", 200)]
    assert jobs.load_food_csvs(spark, folders, foods, standing, "tuesday").count() == 0


def test_without_any_group_file_the_load_fails(spark, sf001, tmp_path):
    (tmp_path / "other.csv").write_text("food\nNever\n")
    with pytest.raises(FileNotFoundError):
        jobs.load_food_csvs(spark, [str(tmp_path)], read_table(spark, sf001, "food_items"))
