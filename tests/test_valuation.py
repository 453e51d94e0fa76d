"""Comparable sales, price estimates, revised district prices and misspelt songs on small made-up rows."""

import datetime as dt
import math
import random

import pytest

from starloom.plans import housing, sale_history, song_links
from starloom.schemas import PLAY_LOG, POSTCODE_GRID, PRICE_CHANGES, PRICE_PAID, SONG_RECORDS
from starloom.session import new_run_dir
from tests.test_price_models import sale

MONTH = "CAST(file_month AS STRING) AS file_month"


def place(postcode, x, y):
    return dict.fromkeys(POSTCODE_GRID.fieldNames()) | {"postcode": postcode, "eastings": str(x), "northings": str(y)}


def test_months_revise_district_prices(spark):
    base = [sale(1, 100, "2020-01-01", district="A"), sale(2, 200, "2020-01-01", district="A"), sale(3, 50, "2021-01-01", district="B"),
            sale(4, 50, "2021-01-01", district=None)]
    change = [
        ("2024-01", 1, "C", sale(1, 150, "2020-01-01", district="A")), ("2024-01", 2, "D", sale(3, 50, "2021-01-01", district="B")),
        ("2024-02", 1, "A", sale(5, 70, "2021-01-01", district="B")), ("2024-02", 2, "C", sale(1, 150, "2020-01-01", district="A", paon="9")),
        ("2024-03", 1, "C", sale(2, 200, "2021-01-01", district="B")),
    ]
    lines = [row | {"file_month": month, "line_no": line, "record_status": status} for month, line, status, row in change]
    root = new_run_dir(spark, "test")
    found = sale_history.publish_district_prices(
        housing.base_sales(spark.createDataFrame(base, PRICE_PAID)), spark.createDataFrame(lines, PRICE_CHANGES), root)
    assert {tuple(r) for r in found.collect()} == {
        ("2024-01", "A", 2020, 2, 2, 150.0, 175.0), ("2024-01", "B", 2021, 1, 0, 50.0, None), ("2024-02", "B", 2021, 0, 1, None, 70.0),
        ("2024-03", "A", 2020, 2, 1, 175.0, 150.0), ("2024-03", "B", 2021, 1, 2, 70.0, 135.0)}
    written = spark.read.parquet(f"{root}/figures").selectExpr(MONTH, "district", "year", "sales", "mean_price")
    assert {tuple(r) for r in written.collect()} == {
        ("2024-01", "A", 2020, 2, 175.0), ("2024-02", "A", 2020, 2, 175.0), ("2024-02", "B", 2021, 1, 70.0),
        ("2024-03", "A", 2020, 1, 150.0), ("2024-03", "B", 2021, 2, 135.0)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_misspelt_songs_equal_comparing_every_pair(spark, most):
    """Short names over few letters, so that many are within reach of each other; one is empty, some are not ASCII."""
    draw = random.Random(most)

    def name():
        return "".join(draw.choice("abé") for _ in range(draw.randrange(7)))

    songs = [(f"S{i % 70:02}", name(), draw.choice([None, "A1", "A2"]), draw.choice([name(), name(), None]), draw.choice([99.5, 100.0, 100.4, 101.0]))
             for i in range(90)]
    played = [(name(), name(), draw.choice([99.9, 100.0, 100.5, 101.5])) for _ in range(60)]
    played += [(s[1], s[3], s[4]) for s in songs[:8] if s[3] is not None]
    catalog = [dict.fromkeys(SONG_RECORDS.fieldNames()) | dict(zip(("song_id", "title", "artist_id", "artist_name", "duration"), s)) for s in songs]
    log = [dict.fromkeys(PLAY_LOG.fieldNames()) | {"page": "NextSong", "sessionId": i, "itemInSession": 0, "song": f" {s.upper()}", "artist": a, "length": n}
           for i, (s, a, n) in enumerate(played)]
    expected = {}
    for s, a, n in played:
        near = [(distance(t, s) + distance(b, a), abs(d - n), i, x is None, x or "") for i, t, x, b, d in songs if b is not None and abs(d - n) <= 0.5]
        best = min((c for c in near if c[0] <= most), default=None)
        expected[f" {s.upper()}", a, n] = (best[2], best[4] or None, best[0]) if best else (None, None, None)
    found = song_links.link_plays_to_catalog(spark.createDataFrame(log + log[:5], PLAY_LOG), spark.createDataFrame(catalog, SONG_RECORDS), most).collect()
    assert {(r.song, r.artist, r.length): (r.song_id, r.artist_id, r.edits) for r in found} == expected
    assert sum(r.plays for r in found) == len(played)
