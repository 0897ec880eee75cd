"""Runnable jobs: each reads its tables from a root folder and returns a DataFrame.

Every ``run_*`` function takes ``(spark, root)`` where ``root`` holds one
``<table>.parquet`` per stored table, and applies the documented defaults
(report date 2024-06-30, 30-day look-back, load time 2024-07-01). Jobs that
change tables write their outputs under a fresh run folder in the cluster's
shared folder (``spark.checkpoint.dir``) and return the written result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators import (
    analytics, approx, habits, imputation, keys, lookup, missing_nutrients, name_matches, profiles, quality,
    recommend, views,
)
from mealgrid.operators.entries import distinct_entries
from mealgrid import schemas
from mealgrid.plans import (
    batches, catalog_cleanup, catalog_load, dashboard, entry_changes, food_changes, profile_changes, replay,
    standing_intake, views_refresh,
)
from mealgrid.session import new_run_folder
from mealgrid.sources import food_files, sinks
from mealgrid.streaming import live
from mealgrid.sources.tables import read_catalog, read_table, table_path

# Load time stamped on rows that a job creates without their own time.
DEFAULT_NOW = dt.datetime(2024, 7, 1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Reporting views ------------------------------------------------------------

def run_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.daily_summary(_t(spark, root, "consumption"), _t(spark, root, "users"))


def run_food_popularity(spark: SparkSession, root: str) -> DataFrame:
    return views.food_popularity(_t(spark, root, "food_items"), _t(spark, root, "consumption"))


def run_user_progress(spark: SparkSession, root: str) -> DataFrame:
    return views.user_progress(_t(spark, root, "users"), _t(spark, root, "consumption"))


def run_daily_health_score(spark: SparkSession, root: str) -> DataFrame:
    return views.daily_health_score(_t(spark, root, "consumption"))


def run_overall_health_score(spark: SparkSession, root: str) -> DataFrame:
    return views.overall_health_score(_t(spark, root, "consumption"))


def run_food_distribution(spark: SparkSession, root: str) -> DataFrame:
    return views.food_distribution(_t(spark, root, "consumption"), _t(spark, root, "users"),
                                   _t(spark, root, "food_items"))


# Dashboard analytics --------------------------------------------------------

def run_calorie_progress(spark: SparkSession, root: str) -> DataFrame:
    return analytics.calorie_progress(_t(spark, root, "consumption"), _t(spark, root, "users"))


def run_health_score_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.health_score_trend(_t(spark, root, "consumption"))


def run_meal_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.meal_distribution(_t(spark, root, "consumption"))


def run_meal_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.meal_share(_t(spark, root, "consumption"))


def run_weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekly_trends(_t(spark, root, "consumption"), _t(spark, root, "users"))


def run_day_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.day_totals(_t(spark, root, "consumption"))


def run_popular_foods_by_user(spark: SparkSession, root: str) -> DataFrame:
    return analytics.popular_foods_by_user(_t(spark, root, "consumption"),
                                           _t(spark, root, "food_items"))


def run_popular_foods_global(spark: SparkSession, root: str) -> DataFrame:
    return analytics.popular_foods_global(_t(spark, root, "food_items"),
                                          _t(spark, root, "consumption"))


def run_healthiest_foods(spark: SparkSession, root: str) -> DataFrame:
    return analytics.healthiest_foods(_t(spark, root, "food_items"), _t(spark, root, "consumption"))


def run_late_logging_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_logging_report(_t(spark, root, "consumption"))


def run_logging_streaks(spark: SparkSession, root: str) -> DataFrame:
    return habits.logging_streaks(_t(spark, root, "consumption"))


def run_monthly_food_trends(spark: SparkSession, root: str) -> DataFrame:
    return habits.monthly_food_trends(_t(spark, root, "consumption"), _t(spark, root, "food_items"))


def run_signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return habits.signup_cohort_retention(_t(spark, root, "users"), _t(spark, root, "consumption"))


def run_target_change_results(spark: SparkSession, root: str) -> DataFrame:
    return habits.target_change_results(_t(spark, root, "user_profile_changes"),
                                        _t(spark, root, "consumption"))


def run_food_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend.food_recommendations(_t(spark, root, "consumption"), _t(spark, root, "food_items"))


def run_foods_eaten_together(spark: SparkSession, root: str) -> DataFrame:
    return habits.foods_eaten_together(_t(spark, root, "consumption"), _t(spark, root, "food_items"))


# Profiles ------------------------------------------------------------------

def run_normalize_body_metrics(spark: SparkSession, root: str) -> DataFrame:
    return profiles.normalize_body_metrics(_t(spark, root, "users"))


def run_calorie_targets(spark: SparkSession, root: str) -> DataFrame:
    return profiles.calorie_targets(_t(spark, root, "users"))


def run_flag_implausible_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.flag_implausible_profiles(_t(spark, root, "users"))


def run_profile_completeness(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_completeness(_t(spark, root, "users"))


def run_preview_targets(spark: SparkSession, root: str) -> DataFrame:
    return profiles.preview_targets(_t(spark, root, "profile_requests"))


def run_target_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return profiles.target_drift_report(_t(spark, root, "users"))


def run_profile_as_of(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_as_of(_t(spark, root, "user_profile_changes"))


def run_audit_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiles.audit_activity_summary(_t(spark, root, "user_profile_changes"))


# Lookups, search and access ------------------------------------------------

def run_food_search(spark: SparkSession, root: str) -> DataFrame:
    return lookup.food_search(_t(spark, root, "food_items"))


def run_food_search_substring(spark: SparkSession, root: str) -> DataFrame:
    return lookup.food_search_substring(_t(spark, root, "food_items"))


def run_food_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup.food_lookup(_t(spark, root, "food_items"), _t(spark, root, "food_requests"))


def run_food_nutrition(spark: SparkSession, root: str) -> DataFrame:
    return lookup.food_nutrition(_t(spark, root, "food_items"))


def run_top_foods_by_density(spark: SparkSession, root: str) -> DataFrame:
    return lookup.top_foods_by_density(_t(spark, root, "food_items"))


def run_user_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup.user_lookup(_t(spark, root, "users"), _t(spark, root, "profile_requests"))


def run_list_users(spark: SparkSession, root: str) -> DataFrame:
    return lookup.list_users(_t(spark, root, "users"))


def run_user_detail(spark: SparkSession, root: str) -> DataFrame:
    return lookup.user_detail(_t(spark, root, "users"), _t(spark, root, "consumption"))


def run_consumption_history(spark: SparkSession, root: str) -> DataFrame:
    return lookup.consumption_history(_t(spark, root, "consumption"), _t(spark, root, "food_items"))


def run_scope_entries(spark: SparkSession, root: str) -> DataFrame:
    return lookup.scope_entries(_t(spark, root, "entry_requests"))


def run_entry_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup.entry_lookup(_t(spark, root, "entry_requests"), _t(spark, root, "consumption"),
                               _t(spark, root, "food_items"))


def run_assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return keys.assign_surrogate_keys(_t(spark, root, "entry_requests"),
                                      _t(spark, root, "consumption"))


# Data quality -------------------------------------------------------------

QUALITY_TABLES = ["users", "food_items", "consumption", "user_profile_changes"]


def _tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: _t(spark, root, n) for n in names}


def run_check_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, QUALITY_TABLES)
    return quality.check_violations(t["consumption"], t["users"], t["food_items"],
                                    t["user_profile_changes"])


def run_unique_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_violations(_tables(spark, root, QUALITY_TABLES))


def run_foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_violations(_tables(spark, root, QUALITY_TABLES))


def run_data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    report = quality.data_quality_report(_tables(spark, root, QUALITY_TABLES))
    return sinks.write_parquet(report, new_run_folder(spark, "data_quality_report") + "/report")


def run_quarantine_bad_entries(spark: SparkSession, root: str) -> DataFrame:
    flagged = quality.quarantine_bad_entries(_t(spark, root, "consumption"),
                                             _t(spark, root, "users"), _t(spark, root, "food_items"))
    folder = new_run_folder(spark, "quarantine_bad_entries")
    written = sinks.write_parquet(flagged, folder + "/flagged")
    sinks.write_parquet(written.where("valid").drop("valid", "rules"), folder + "/clean")
    sinks.write_parquet(written.where("NOT valid").drop("valid"), folder + "/quarantined")
    return written.select("entry_id", "valid", "rules")


def run_near_duplicate_food_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.near_duplicate_food_names(_t(spark, root, "food_items"))


def run_entry_snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.entry_snapshot_drift(_t(spark, root, "consumption"), _t(spark, root, "food_items"))


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(_t(spark, root, "users"), _t(spark, root, "food_items"),
                                    _t(spark, root, "consumption"))


def run_consumption_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the log with one row per entry_id and report how many repeats went."""
    stored = _t(spark, root, "consumption")
    folder = new_run_folder(spark, "consumption_dedup")
    deduped = sinks.write_parquet(distinct_entries(stored), folder + "/consumption")
    stored_rows, kept_rows = stored.count(), deduped.count()
    sinks.write_report(spark, folder + "/report", stored_rows=stored_rows, kept_rows=kept_rows,
                       repeats_removed=stored_rows - kept_rows)
    return deduped


# Sources and sinks --------------------------------------------------------

def run_typed_table_load(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "typed_table_load")
    # With the file's own columns, so that absent ones take their defaults.
    stored = spark.read.parquet(table_path(root, "consumption"))
    return sinks.typed_table_load(stored, "consumption",
                                  folder + "/consumption", DEFAULT_NOW)


def run_evolve_food_ownership(spark: SparkSession, root: str) -> DataFrame:
    return read_catalog(spark, table_path(root, "food_items"))


def run_export_json_records(spark: SparkSession, root: str) -> DataFrame:
    daily = views.daily_summary(_t(spark, root, "consumption"), _t(spark, root, "users"))
    return sinks.export_json_records(daily, new_run_folder(spark, "export_json_records") + "/json")


# Food-file loading ---------------------------------------------------------

def _layouts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, root, "food_file_rows"), _t(spark, root, "food_file_rows_alt")


def run_food_file_scan(spark: SparkSession, root: str) -> DataFrame:
    first, second = _layouts(spark, root)
    scan = food_files.food_file_scan(("first", first), ("second", second))
    food_files.warn_missing_files(scan)
    return scan


def run_resolve_header_aliases(spark: SparkSession, root: str) -> DataFrame:
    return food_files.aliased_rows(*_layouts(spark, root))


def run_union_food_files(spark: SparkSession, root: str) -> DataFrame:
    return food_files.union_food_files(*_layouts(spark, root))


def run_clean_food_names(spark: SparkSession, root: str) -> DataFrame:
    aliased = food_files.aliased_rows(*_layouts(spark, root))
    return catalog_load.clean_food_names(aliased).select("source_file", "line_no", "food_name")


def run_coerce_nutrients(spark: SparkSession, root: str) -> DataFrame:
    return catalog_load.coerce_nutrients(food_files.aliased_rows(*_layouts(spark, root)))


def run_missing_nutrient_estimates(spark: SparkSession, root: str) -> DataFrame:
    return missing_nutrients.missing_nutrient_estimates(food_files.aliased_rows(*_layouts(spark, root)))


def run_probable_catalog_matches(spark: SparkSession, root: str) -> DataFrame:
    names = catalog_load.clean_food_names(food_files.aliased_rows(*_layouts(spark, root))).select("food_name")
    return name_matches.probable_catalog_matches(names, _t(spark, root, "food_items"))


def run_dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    aliased = food_files.aliased_rows(*_layouts(spark, root))
    cleaned = catalog_load.clean_food_names(aliased).select("source_file", "line_no", "food_name")
    return catalog_load.dedup_keep_first(cleaned).select("food_name", "source_file", "line_no")


def run_catalog_etl(spark: SparkSession, root: str) -> DataFrame:
    first, second = _layouts(spark, root)
    folder = new_run_folder(spark, "catalog_etl")
    clean = sinks.write_parquet(catalog_load.catalog_etl(first, second, DEFAULT_NOW),
                                folder + "/clean")
    sinks.write_report(spark, folder + "/report", raw_rows=first.count() + second.count(),
                       clean_rows=clean.count())
    return clean


def _catalog_run(spark: SparkSession, root: str, job: str, reload: bool,
                 standing_folder: str | None = None, load_id: str | None = None) -> DataFrame:
    first, second = _layouts(spark, root)
    folder = new_run_folder(spark, job)
    if not reload:
        food_files.warn_missing_files(
            food_files.food_file_scan(("first", first), ("second", second)))
    etl = sinks.write_parquet(catalog_load.catalog_etl_rows(first, second, DEFAULT_NOW),
                              folder + "/etl")
    catalog = _t(spark, root, "food_items")
    if reload:
        rows, check = catalog_load.catalog_reload(etl, _t(spark, root, "consumption"), catalog)
    else:
        rows, check = catalog_load.append_load(etl, catalog, standing_folder or folder,
                                               load_id or "first")
    sinks.write_report(spark, folder + "/report", raw_rows=first.count() + second.count(),
                       clean_rows=check.rows, refused=check.refused, reason=check.reason)
    if check.refused:
        return rows
    return sinks.write_parquet(rows, folder + "/food_items") if reload else rows


def run_catalog_bulk_append(spark: SparkSession, root: str) -> DataFrame:
    return _catalog_run(spark, root, "catalog_bulk_append", reload=False)


def run_catalog_reload(spark: SparkSession, root: str) -> DataFrame:
    return _catalog_run(spark, root, "catalog_reload", reload=True)


def run_food_catalog_load(spark: SparkSession, root: str, standing_folder: str | None = None,
                          load_id: str | None = None) -> DataFrame:
    """Load the food files into the catalog, all or nothing.

    With a ``standing_folder`` the load joins those before it there, under its own
    ``load_id``; without one each run stands alone.
    """
    return _catalog_run(spark, root, "food_catalog_load", False, standing_folder, load_id)


def run_catalog_reload_on_empty_log(spark: SparkSession, root: str) -> DataFrame:
    """Set up the catalog of a site that hasn't opened, so nothing is in its log."""
    rows = spark.read.schema(schemas.struct_of("food_file_rows")).parquet(table_path(root, "opening_food_rows"))
    folder = new_run_folder(spark, "catalog_reload_on_empty_log")
    etl = sinks.write_parquet(catalog_load.clean_catalog_rows(food_files.aliased_rows(rows), DEFAULT_NOW),
                              folder + "/etl")
    nothing = {name: spark.createDataFrame([], schemas.struct_of(name)) for name in ("consumption", "food_items")}
    catalog, check = catalog_load.catalog_reload(etl, nothing["consumption"], nothing["food_items"])
    sinks.write_report(spark, folder + "/report", raw_rows=rows.count(), clean_rows=check.rows,
                       refused=check.refused, reason=check.reason)
    return catalog if check.refused else sinks.write_parquet(catalog, folder + "/food_items")


def run_merge_duplicate_foods(spark: SparkSession, root: str) -> DataFrame:
    """Merge foods with like names; write the new catalog and the log that names the kept foods."""
    foods, log = _t(spark, root, "food_items"), _t(spark, root, "consumption")
    folder = new_run_folder(spark, "merge_duplicate_foods")
    merged = sinks.write_parquet(
        catalog_cleanup.merge_duplicate_foods(catalog_cleanup.duplicate_foods(foods), log), folder + "/merged")
    catalog, new_log = catalog_cleanup.without_duplicates(foods, log, merged)
    sinks.write_parquet(catalog, folder + "/food_items")
    sinks.write_parquet(new_log, folder + "/consumption")
    return merged


def load_food_csvs(spark: SparkSession, folders: list[str], food_items: DataFrame,
                   standing_folder: str | None = None, load_id: str | None = None,
                   now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Load all food CSV files under some folders into the catalog, all or nothing.

    Returns the rows appended to ``food_items``, none when the load is refused; the report
    beside them says why. ``standing_folder`` and ``load_id`` are those of
    ``run_food_catalog_load``.
    """
    folder = new_run_folder(spark, "csv_catalog_load")
    raw = sinks.write_parquet(food_files.read_food_csvs(spark, folders), folder + "/raw")
    food_files.warn_missing_files(food_files.food_file_scan(("csv", raw)))
    etl = sinks.write_parquet(catalog_load.clean_catalog_rows(raw, now), folder + "/etl")
    rows, check = catalog_load.append_load(etl, food_items, standing_folder or folder, load_id or "first")
    sinks.write_report(spark, folder + "/report", raw_rows=raw.count(), clean_rows=check.rows,
                       refused=check.refused, reason=check.reason)
    return rows


# Entry requests ------------------------------------------------------------

def run_scale_portions(spark: SparkSession, root: str) -> DataFrame:
    return entry_changes.scale_portions(_t(spark, root, "entry_requests"),
                                        _t(spark, root, "food_items"))


def run_score_entries(spark: SparkSession, root: str) -> DataFrame:
    return entry_changes.score_entries(_t(spark, root, "entry_requests"),
                                       _t(spark, root, "food_items"))


def run_log_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Apply create requests; append accepted entries, write rejections."""
    folder = new_run_folder(spark, "log_consumption")
    result = sinks.write_parquet(
        entry_changes.log_consumption(_t(spark, root, "entry_requests"),
                                      _t(spark, root, "food_items"), _t(spark, root, "users"),
                                      _t(spark, root, "consumption")),
        folder + "/results")
    accepted = result.where("status = 'accepted'").select(*schemas.columns_of("consumption"))
    sinks.write_parquet(accepted, folder + "/consumption_appended")
    sinks.write_parquet(result.where("status = 'rejected'").select("request_seq", "reason"),
                        folder + "/rejected")
    return result


def run_patch_consumption(spark: SparkSession, root: str) -> DataFrame:
    return entry_changes.patch_consumption(_t(spark, root, "entry_requests"),
                                           _t(spark, root, "consumption"),
                                           _t(spark, root, "food_items"))


def run_delete_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Apply delete requests and write the log without the deleted entries."""
    consumption = _t(spark, root, "consumption")
    folder = new_run_folder(spark, "delete_consumption")
    result = sinks.write_parquet(
        entry_changes.delete_consumption(_t(spark, root, "entry_requests"), consumption),
        folder + "/results")
    sinks.write_parquet(entry_changes.apply_deletes(consumption, result), folder + "/consumption")
    return result


def run_entry_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Whole change job on the log: write every outcome, then the new log from them.

    The run folder is fresh, so the input is never overwritten. Outcomes are
    written once and the new log is built from the written outcomes, so a rerun
    after a stop writes the same table.
    """
    tables = _tables(spark, root, ["consumption", "food_items", "users"])
    changed, _ = batches.entry_batch(_t(spark, root, "entry_requests"), tables, new_run_folder(spark, "entry_request_batch"))
    return changed["consumption"]


# Catalog requests ----------------------------------------------------------

def run_food_edit_permissions(spark: SparkSession, root: str) -> DataFrame:
    return food_changes.food_edit_permissions(_t(spark, root, "food_requests"),
                                              _t(spark, root, "food_items"))


def run_insert_foods(spark: SparkSession, root: str) -> DataFrame:
    """Apply new-food requests; append accepted foods and write rejections."""
    folder = new_run_folder(spark, "insert_foods")
    result = sinks.write_parquet(
        food_changes.insert_foods(_t(spark, root, "food_requests"), _t(spark, root, "food_items")),
        folder + "/results")
    sinks.write_parquet(result.where("status = 'accepted'")
                        .select(*schemas.columns_of("food_items")), folder + "/food_items_appended")
    sinks.write_parquet(result.where("status = 'rejected'").select("request_seq", "reason"),
                        folder + "/rejected")
    return result


def run_patch_foods(spark: SparkSession, root: str) -> DataFrame:
    """Apply food edits and write the new catalog."""
    foods = _t(spark, root, "food_items")
    folder = new_run_folder(spark, "patch_foods")
    result = sinks.write_parquet(food_changes.patch_foods(_t(spark, root, "food_requests"), foods),
                                 folder + "/results")
    accepted = result.where("status = 'accepted'").select(
        "food_id", *[F.col(c).alias(f"u_{c}") for c in food_changes.FOOD_VALUES])
    patched = foods.join(accepted, "food_id", "left").select(*[
        (F.coalesce(F.col(f"u_food_name"), F.col(c)) if c == "food_name" else
         F.when(F.col("u_food_name").isNotNull(), F.col(f"u_{c}")).otherwise(F.col(c))
         if c in food_changes.FOOD_VALUES else F.col(c)).alias(c)
        for c in schemas.columns_of("food_items")])
    sinks.write_parquet(patched, folder + "/food_items")
    return result


def run_delete_foods(spark: SparkSession, root: str) -> DataFrame:
    """Apply food deletions and write the catalog without the deleted foods."""
    foods = _t(spark, root, "food_items")
    folder = new_run_folder(spark, "delete_foods")
    result = sinks.write_parquet(
        food_changes.delete_foods(_t(spark, root, "food_requests"), foods,
                                  _t(spark, root, "consumption")), folder + "/results")
    sinks.write_parquet(food_changes.remove_deleted(foods, result), folder + "/food_items")
    return result


def run_food_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Whole catalog change job: write the new catalog and every rejection."""
    tables = _tables(spark, root, ["food_items", "consumption"])
    changed, _ = batches.food_batch(_t(spark, root, "food_requests"), tables, new_run_folder(spark, "food_request_batch"))
    return changed["food_items"]


# Profile requests ----------------------------------------------------------

def run_register_users(spark: SparkSession, root: str) -> DataFrame:
    return profile_changes.register_users(_t(spark, root, "profile_requests"),
                                          _t(spark, root, "users"))


def run_create_users(spark: SparkSession, root: str) -> DataFrame:
    return profile_changes.create_users(_t(spark, root, "profile_requests"),
                                        _t(spark, root, "users"))


def _edit_job(spark: SparkSession, root: str, job: str, op: str) -> DataFrame:
    requests, users = _t(spark, root, "profile_requests"), _t(spark, root, "users")
    folder = new_run_folder(spark, job)
    apply = {"update_own": profile_changes.update_own_profiles,
             "complete": profile_changes.complete_profiles,
             "admin_update": profile_changes.admin_update_users}[op]
    result = sinks.write_parquet(apply(requests, users), folder + "/results")
    updatable = [c for c in result.columns if c not in ("request_seq", "user_id", "status", "reason")]
    accepted = result.where("status = 'accepted'").select(
        "user_id", *[F.col(c).alias(f"u_{c}") for c in updatable], F.lit(True).alias("_upd"))
    new_users = users.join(accepted, "user_id", "left").select(*[
        (F.when(F.col("_upd"), F.col(f"u_{c}")).otherwise(F.col(c)) if c in updatable
         else F.col(c)).alias(c) for c in schemas.columns_of("users")])
    sinks.write_parquet(new_users, folder + "/users")
    audit = profile_changes.profile_change_audit(requests.where(F.col("op") == op), users)
    batches.append_audit(audit, _t(spark, root, "user_profile_changes"), folder)
    return result


def run_update_own_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _edit_job(spark, root, "update_own_profiles", "update_own")


def run_complete_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _edit_job(spark, root, "complete_profiles", "complete")


def run_admin_update_users(spark: SparkSession, root: str) -> DataFrame:
    return _edit_job(spark, root, "admin_update_users", "admin_update")


def run_profile_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of accepted profile edits, appended with new change ids."""
    changes = _t(spark, root, "user_profile_changes")
    audit = profile_changes.profile_change_audit(_t(spark, root, "profile_requests"),
                                                 _t(spark, root, "users"))
    folder = new_run_folder(spark, "profile_change_audit")
    written = sinks.write_parquet(audit, folder + "/audit")
    batches.append_audit(written, changes, folder)
    return written


def run_delete_users(spark: SparkSession, root: str) -> DataFrame:
    """Apply admin deletions and cascade them to entries, audit rows, owners and editors."""
    t = _tables(spark, root, ["profile_requests", "users", "consumption", "food_items",
                              "user_profile_changes"])
    folder = new_run_folder(spark, "delete_users")
    result = sinks.write_parquet(profile_changes.delete_users(
        t["profile_requests"], t["users"], t["consumption"], t["food_items"],
        t["user_profile_changes"]), folder + "/results")
    gone = result.where("status = 'accepted'").select("user_id")
    new_log, foods, changes = profile_changes.cascade_user_deletes(
        gone, t["consumption"], t["food_items"], t["user_profile_changes"])
    sinks.write_parquet(t["users"].join(gone, "user_id", "left_anti"), folder + "/users")
    sinks.write_parquet(new_log, folder + "/consumption")
    sinks.write_parquet(foods, folder + "/food_items")
    sinks.write_parquet(changes, folder + "/user_profile_changes")
    return result


def run_profile_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Whole profile change job: new users, audit rows, cascades and rejections."""
    changed, _ = batches.profile_batch(_t(spark, root, "profile_requests"), _tables(spark, root, QUALITY_TABLES),
                                       new_run_folder(spark, "profile_request_batch"))
    return changed["users"]


def run_standing_tables_intake(spark: SparkSession, root: str, standing_folder: str | None = None) -> DataFrame:
    """Apply all requests quarter by quarter to the tables kept in ``standing_folder``.

    Without one the run starts from the given tables in a folder of its own.
    """
    names = ["profile_requests", "food_requests", "entry_requests"]
    return standing_intake.standing_tables_intake(
        spark, standing_folder or new_run_folder(spark, "standing_tables"),
        {name: table_path(root, name) for name in QUALITY_TABLES}, _tables(spark, root, names))


# Approximate reports and imputation -----------------------------------------

def run_approx_food_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_food_reach(_t(spark, root, "consumption"))


def run_approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_users(_t(spark, root, "consumption"))


def run_approx_daily_calorie_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_calorie_quantiles(_t(spark, root, "consumption"))


def run_meal_type_imputation(spark: SparkSession, root: str) -> DataFrame:
    return imputation.meal_type_imputation(_t(spark, root, "consumption"),
                                           _t(spark, root, "food_items"))


# Streaming -------------------------------------------------------------------

def run_live_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "live_daily_summary")
    return live.live_daily_summary(spark, live.stream_table(spark, root, "consumption"),
                                   _t(spark, root, "users"), folder)


def run_live_food_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "live_food_counts")
    return live.live_food_counts(spark, live.stream_table(spark, root, "consumption"), folder)


def run_entry_request_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "entry_request_stream")
    return live.entry_request_stream(
        spark, live.stream_table(spark, root, "entry_requests"), _t(spark, root, "food_items"),
        _t(spark, root, "users"), _t(spark, root, "consumption"), folder)


# Nightly refresh and dashboard -----------------------------------------------

def run_views_refresh(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run_folder(spark, "views_refresh")
    return views_refresh.views_refresh(spark, _t(spark, root, "users"), _t(spark, root, "food_items"),
                                       _t(spark, root, "consumption"), folder)


def run_user_dashboard_bundle(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.user_dashboard_bundle(_t(spark, root, "consumption"), _t(spark, root, "users"),
                                           _t(spark, root, "food_items"))


def run_dashboard_for_user(spark: SparkSession, root: str, user_id: int = 7) -> DataFrame:
    """The dashboard page of one user, by default the heaviest logger."""
    return dashboard.dashboard_for_user(_t(spark, root, "consumption"), _t(spark, root, "users"),
                                        _t(spark, root, "food_items"), user_id)


def run_sequential_request_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay entry requests in order; write the final log and return every outcome."""
    folder = new_run_folder(spark, "sequential_request_replay")
    results, final_log = replay.sequential_request_replay(
        _t(spark, root, "entry_requests"), _t(spark, root, "consumption"),
        _t(spark, root, "food_items"), _t(spark, root, "users"), folder)
    written = sinks.write_parquet(results, folder + "/results")
    sinks.write_parquet(final_log, folder + "/consumption")
    return written
