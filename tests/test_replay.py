"""Requests on one entry apply in order, each to what the earlier ones left, with exact ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mealgrid.plans.replay import sequential_request_replay
from mealgrid.schemas import CONSUMPTION, NUTRIENTS
from mealgrid.sources.tables import conform

OWNER = 2**53 + 1  # as a double it would equal its neighbour below


def test_requests_on_one_entry_apply_in_order(spark, tmp_path):
    log = spark.createDataFrame([(1, OWNER, 1, dt.date(2024, 1, 1), Decimal(1), *[Decimal(5)] * 6, 50, "Lunch",
                                  dt.datetime(2024, 1, 1))] * 2, CONSUMPTION)
    asked = [(1, OWNER - 1, "delete", [], None, 1), (2, OWNER, "update", ["portion_size"], Decimal(2), 1),
             (3, OWNER, "update", [], None, 1), (4, OWNER, "update", ["portion_size"], Decimal(-1), 1),
             (5, OWNER, "update", ["portion_size"], Decimal(3), 1), (6, OWNER, "update", ["date"], None, None)]
    requests = spark.createDataFrame([(*r, "user", dt.datetime(2024, 1, 2)) for r in asked],
                                     "request_seq bigint, actor_id bigint, op string, set_fields array<string>, "
                                     "portion_size decimal(10,2), entry_id bigint, actor_role string, submitted_at timestamp_ntz")
    users = conform(spark.createDataFrame([(OWNER, "ana")], "user_id bigint, username string"), "users")
    foods = conform(spark.createDataFrame([(1, "Soup", *[Decimal(5)] * 6)], "food_id bigint, food_name string, " + ", ".join(
        f"{n} decimal(10,2)" for n in NUTRIENTS)), "food_items")
    results, final_log = sequential_request_replay(conform(requests, "entry_requests"), log, foods, users, str(tmp_path))
    reasons = [row.reason for row in results.orderBy("request_seq").collect()]
    assert reasons == ["forbidden", None, "empty_patch", "invalid", None, "not_found"]
    (entry,) = final_log.collect()
    assert (entry.user_id, entry.portion_size, entry.calories) == (OWNER, 3, 15)
