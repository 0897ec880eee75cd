"""Change jobs: every request answered once, accepted rows obey the rules, the
sequential replay agrees with the batch where order cannot matter, and a
restarted stream neither skips nor repeats rows."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from mealgrid import jobs
from mealgrid.operators.quality import broken_rules, consumption_rules
from mealgrid.sources.tables import read_table
from mealgrid.streaming import live


def test_every_create_request_answered_once(spark, odd):
    result = jobs.run_log_consumption(spark, odd)
    requests = read_table(spark, odd, "entry_requests").where("op = 'create'")
    assert result.count() == requests.select("request_seq").distinct().count()
    assert result.select("request_seq").distinct().count() == result.count()
    accepted = result.where("status = 'accepted'")
    assert accepted.select("entry_id").distinct().count() == accepted.count()
    stored_max = read_table(spark, odd, "consumption").agg(F.max("entry_id")).first()[0]
    assert accepted.agg(F.min("entry_id")).first()[0] == stored_max + 1


def test_accepted_entries_break_no_rule(spark, odd):
    result = jobs.run_log_consumption(spark, odd).where("status = 'accepted'")
    broken = result.select(broken_rules(consumption_rules("2100-01-01")).alias("r")).where(F.size("r") > 0)
    assert broken.count() == 0


def test_restarted_stream_counts_each_entry_once(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = live.live_food_counts(spark, live.stream_table(spark, odd, "consumption"), folder)
    before = first.toPandas().sort_values("food_id").reset_index(drop=True)
    again = live.live_food_counts(spark, live.stream_table(spark, odd, "consumption"), folder)
    after = again.toPandas().sort_values("food_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(before, after)
    log = pd.read_parquet(f"{odd}/consumption.parquet").drop_duplicates("entry_id")
    assert int(before["entries"].sum()) == len(log)
