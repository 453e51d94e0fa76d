"""Plan checks: every job stays in native expressions, never builds a cartesian
product, and reads only the columns it needs."""

import io
from contextlib import redirect_stdout

import pytest

from starloom.jobs import housing, keyed, music, quality

# Jobs that only build a plan (no writes), so explaining them is cheap.
PLANNED = {
    music: ["fact_plays", "fact_plays_hashed", "dim_songs", "dim_artists", "dim_users_distinct",
            "dim_users_latest", "dim_users_upserted", "dim_time", "song_catalog",
            "duplicate_catalog_matches", "top_songs", "top_artists", "last_play_per_user",
            "daily_active_users", "session_summary", "user_level_changes",
            "plays_by_hour_weekday", "unmatched_plays", "approx_listeners_per_song",
            "plays_star_view"],
    housing: ["clean_sales", "standard_sales_only", "dim_property", "dim_date", "fact_sales",
              "assign_property_ids", "dim_postcode", "postcode_latlon_grid", "postcode_latlon_utm",
              "sales_star_view", "monthly_sales_changes", "replay_sales_changes", "avg_price_by_area",
              "price_change_by_area", "sales_volume_by_type_month", "new_build_share_by_district",
              "district_price_ranking", "repeat_sales", "approx_median_price_by_district"],
    keyed: ["play_extract", "plays_by_session_item", "plays_by_user_session", "users_by_song"],
    quality: ["check_not_null", "check_unique_keys", "check_orphan_keys", "check_type_violations",
              "table_row_counts", "table_preview"],
}
CASES = [(mod, name) for mod, names in PLANNED.items() for name in names]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_plan_is_native_and_has_no_cartesian(spark, sf0001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "PythonUDF"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name,tables", [("check_not_null", 4), ("check_type_violations", 3)])
def test_checks_scan_each_table_once(spark, sf0001, name, tables):
    plan = _plan(getattr(quality, name)(spark, sf0001))
    assert plan.count("ReadSchema") == tables


def test_fact_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(music.fact_plays(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    log_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "sessionId" in line][0]
    for unused in ("registration", "method", "status", "auth", "firstName", "source_file"):
        assert unused not in log_schema
