"""Grid conversions against fixed control points; approximate reports against exact answers."""

import pytest

from starloom.functions.geo import NATIONAL_GRID, inverse_transverse_mercator, utm_to_latlon
from starloom.functions.geo import national_grid_to_latlon
from starloom.jobs import housing, music
from tests.compare import duckdb_rows


def test_utm_control_points(spark):
    df = spark.createDataFrame([("500000", "0"), ("530000", "180000"), ("99999", "5"),
                                ("", "1"), ("1000000", "0")], "eastings string, northings string")
    rows = {r["eastings"]: r for r in utm_to_latlon(df).collect()}
    assert set(rows) == {"500000", "530000"}
    assert rows["500000"]["latitude"] == pytest.approx(0.0, abs=1e-9)
    assert rows["500000"]["longitude"] == pytest.approx(-3.0, abs=1e-6)
    assert rows["530000"]["latitude"] == pytest.approx(1.628494, abs=1e-5)
    assert rows["530000"]["longitude"] == pytest.approx(-2.730290, abs=1e-5)


def test_national_grid_before_and_after_datum_shift(spark):
    # The grid's true origin and the published worked example of the conversion.
    df = spark.createDataFrame([(400000.0, -100000.0), (651409.903, 313177.270)], "e double, n double")
    rows = inverse_transverse_mercator(df, "e", "n", NATIONAL_GRID).collect()
    assert rows[0]["latitude"] == pytest.approx(49.0, abs=1e-7)
    assert rows[0]["longitude"] == pytest.approx(-2.0, abs=1e-7)
    assert rows[1]["latitude"] == pytest.approx(52.657570, abs=1e-6)
    assert rows[1]["longitude"] == pytest.approx(1.717922, abs=1e-6)
    shifted = national_grid_to_latlon(
        spark.createDataFrame([("651410", "313177")], "eastings string, northings string")).collect()[0]
    # The same place after the datum shift, which moves it by roughly 130 m.
    assert shifted["latitude"] == pytest.approx(52.65798, abs=1e-5)
    assert shifted["longitude"] == pytest.approx(1.71605, abs=1e-5)


def test_postcode_jobs_keep_only_valid_rows(spark, sf001):
    grid = housing.postcode_latlon_grid(spark, sf001).collect()
    utm = housing.postcode_latlon_utm(spark, sf001).collect()
    _, expect_grid = duckdb_rows(
        "SELECT count(*) FROM postcode_grid WHERE regexp_full_match(eastings, '[0-9]+') "
        "AND regexp_full_match(northings, '[0-9]+') AND CAST(eastings AS BIGINT) <= 700000 "
        "AND CAST(northings AS BIGINT) <= 1300000", sf001)
    _, expect_utm = duckdb_rows(
        "SELECT count(*) FROM postcode_grid WHERE regexp_full_match(eastings, '[0-9]+') "
        "AND regexp_full_match(northings, '[0-9]+') AND CAST(eastings AS BIGINT) BETWEEN 100000 AND 999999 "
        "AND CAST(northings AS BIGINT) <= 10000000", sf001)
    assert len(grid) == expect_grid[0][0] and len(utm) == expect_utm[0][0]
    assert all(49 < r["latitude"] < 62 and -9 < r["longitude"] < 3 for r in grid)


def test_dim_postcode_rows_and_names(spark, odd):
    got = housing.dim_postcode(spark, odd)
    expected_sql = """
    WITH d AS (SELECT district_code, district_name FROM (
        SELECT *, row_number() OVER (PARTITION BY district_code ORDER BY pos DESC) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM district_codes)) WHERE rn = 1)
    SELECT upper(replace(trim(g.postcode, ' ' || chr(9) || chr(13) || chr(10)), ' ', '')) AS code,
           d.district_name AS district,
           CASE substr(country_code, 1, 1) WHEN 'E' THEN 'England' WHEN 'W' THEN 'Wales'
             WHEN 'S' THEN 'Scotland' WHEN 'N' THEN 'Northern Ireland' END AS country
    FROM postcode_grid g LEFT JOIN d ON g.admin_district_code = d.district_code
    WHERE regexp_full_match(eastings, '[+-]?[0-9]+') AND regexp_full_match(northings, '[+-]?[0-9]+')
    """
    _, rows = duckdb_rows(expected_sql, odd)
    expect = sorted(r for r in rows if None not in r)
    have = sorted(tuple(r) for r in got.select("code", "district", "country").collect())
    assert have == expect


def test_approx_listeners_within_bound(spark, sf001):
    approx = {(r["song"], r["artist"]): r for r in music.approx_listeners_per_song(spark, sf001).collect()}
    _, exact = duckdb_rows("""
        WITH p AS (SELECT DISTINCT ON (sessionId, itemInSession) * FROM play_log WHERE page = 'NextSong')
        SELECT song, artist, count(*), count(DISTINCT CASE WHEN userId <> '' THEN userId END)
        FROM p GROUP BY song, artist""", sf001)
    assert len(exact) == len(approx)
    close = 0
    for song, artist, plays, listeners in exact:
        r = approx[(song, artist)]
        assert r["plays"] == plays and r["listeners"] >= 0
        close += abs(r["listeners"] - listeners) <= 0.05 * max(listeners, 1)
    assert close >= 0.95 * len(exact)


def test_approx_quartiles_within_rank_bound(spark, sf001):
    got = {(r["district"], r["year"]): r for r in housing.approx_median_price_by_district(spark, sf001).collect()}
    _, groups = duckdb_rows("""
        WITH s AS (SELECT DISTINCT * FROM price_paid WHERE record_status = 'A')
        SELECT district, CAST(year(CAST(try_strptime(date_of_transfer, '%Y-%m-%d %H:%M') AS DATE)) AS INTEGER),
               list(CAST(price AS INTEGER) ORDER BY CAST(price AS INTEGER))
        FROM s WHERE regexp_full_match(price, '[0-9]+') GROUP BY 1, 2""", sf001)
    assert len(groups) == len(got)
    for district, year, prices in groups:
        r = got[(district, year)]
        n = len(prices)
        assert r["sales"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = sum(1 for p in prices if p < r[col])
            hi = sum(1 for p in prices if p <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (district, year, col)
