"""A log in many files is read in few batches; entries repeated in later batches count once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from mealgrid import schemas
from mealgrid.sources.tables import conform, read_table
from mealgrid.streaming import live

#: Each file repeats the last entry of the one before.
FILES = [[1, 2], [2, 3], [3, 4]]


@pytest.fixture
def log_in_files(spark, tmp_path) -> str:
    for ids in FILES:
        rows = [(i, 7, 1 + i % 2, dt.date(2024, 1, 1), Decimal(1), *[Decimal(10 * i)] * 6, 50 + i, "Lunch",
                 dt.datetime(2024, 1, 1, i)) for i in ids]
        frame = spark.createDataFrame(rows, schemas.CONSUMPTION)
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/tables/consumption.parquet")
    return f"{tmp_path}/tables"


def batches_of(folder: str) -> int:
    return len(list(Path(folder).glob(f"{live.BATCH}=*")))


@pytest.mark.parametrize(("limit", "batches"), [({}, 1), ({"batch_bytes": 1}, len(FILES))])
def test_daily_summary_takes_files_together(spark, log_in_files, tmp_path, limit, batches):
    users = conform(spark.createDataFrame([(7, "ana")], "user_id bigint, username string"), "users")
    stream = live.stream_table(spark, log_in_files, "consumption", **limit)
    (day,) = live.live_daily_summary(spark, stream, users, f"{tmp_path}/run").collect()
    assert (day.meals_count, day.total_calories) == (4, 100)
    assert batches_of(f"{tmp_path}/run/daily_deltas") == batches


@pytest.mark.parametrize(("limit", "batches"), [({}, 1), ({"batch_bytes": 1}, len(FILES))])
def test_food_counts_take_files_together(spark, log_in_files, tmp_path, limit, batches):
    stream = live.stream_table(spark, log_in_files, "consumption", **limit)
    counts = live.live_food_counts(spark, stream, f"{tmp_path}/run").orderBy("food_id").collect()
    assert [tuple(row) for row in counts] == [(1, 2, 1, 60), (2, 2, 1, 40)]
    assert batches_of(f"{tmp_path}/run/food_deltas") == batches
    # Eaters are told apart when the batches are merged, so no list of all pairs is kept for later ones.
    assert {p.name for p in Path(f"{tmp_path}/run").iterdir()} == {"_checkpoint", "entries", "food_deltas"}


@pytest.mark.parametrize(("limit", "batches"), [({}, 1), ({"batch_bytes": 1}, len(FILES))])
def test_new_entry_requests_take_files_together(spark, log_in_files, tmp_path, limit, batches):
    for seqs in FILES:
        rows = [(seq, 7, "user", "create", ["food_id", "date"], 1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)) for seq in seqs]
        sent = spark.createDataFrame(rows, "request_seq bigint, actor_id bigint, actor_role string, op string, "
                                           "set_fields array<string>, food_id bigint, date date, submitted_at timestamp_ntz")
        conform(sent, "entry_requests").coalesce(1).write.mode("append").parquet(f"{log_in_files}/entry_requests.parquet")
    users = conform(spark.createDataFrame([(7, "ana")], "user_id bigint, username string"), "users")
    foods = conform(spark.createDataFrame([(1, "Soup", *[Decimal(5)] * 6)], "food_id bigint, food_name string, " + ", ".join(
        f"{n} decimal(10,2)" for n in schemas.NUTRIENTS)), "food_items")
    stream = live.stream_table(spark, log_in_files, "entry_requests", **limit)
    added = live.entry_request_stream(spark, stream, foods, users, read_table(spark, log_in_files, "consumption"), f"{tmp_path}/run")
    assert sorted((r.request_seq, r.entry_id) for r in added.collect()) == [(1, 5), (2, 6), (3, 7), (4, 8)]
    assert batches_of(f"{tmp_path}/run/appended") == batches
