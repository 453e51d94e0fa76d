"""Price index, local prices, sale history, delivered sale files and song pairs on small made-up rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.plans import housing, price_models, sale_history
from starloom.plans.sale_files import load_sale_files
from starloom.schemas import POSTCODE_GRID, PRICE_CHANGES, PRICE_PAID, PRICE_PAID_FIELDS
from starloom.session import new_run_dir
from starloom.sinks.files import write_csv


def sale(number, price, date, postcode="AB1 2CD", **more):
    row = dict.fromkeys(PRICE_PAID_FIELDS) | {
        "transaction_unique_identifier": f"{{{number}}}", "price": str(price), "date_of_transfer": f"{date} 00:00",
        "postcode": postcode, "paon": "1", "street": "HIGH ST", "ppd_category_type": "A", "record_status": "A",
    }
    return row | more


def test_price_index_is_the_least_squares_fit_of_all_pairs(spark):
    homes = {"1": [(1999, 100), (2001, 150), (2001, 160), (2004, 300)], "2": [(1999, 90), (2004, 200)], "3": [(2001, 70), (1999, 50)],
             None: [(2010, 10), (2012, 20)], "5": [(2004, 5)]}
    rows = [sale(f"{home}-{i}", price, f"{year}-0{i + 1}-02", paon=home) for home, sold in homes.items() for i, (year, price) in enumerate(sold)]
    rows += [rows[0], sale("x", 1, "2030-01-01", street=None), sale("y", 0, "2030-01-01"), sale("z", "1.5", "2030-01-01")]
    found = {r.year: r for r in price_models.house_price_index(spark.createDataFrame(rows, PRICE_PAID)).collect()}
    pairs = [(1999, 2001, 150 / 100), (2001, 2004, 300 / 160), (1999, 2004, 200 / 90), (1999, 2001, 70 / 50)]
    years = [2001, 2004]
    fit = np.linalg.lstsq([[(b == y) - (a == y) for y in years] for a, b, _ in pairs], [math.log(r) for *_, r in pairs])[0]
    assert found[1999].price_index == 100 and (found[1999].pairs, found[2001].pairs, found[2004].pairs) == (3, 3, 2)
    assert np.allclose([found[y].price_index for y in years], 100 * np.exp(fit), rtol=1e-12)
    assert sorted(found) == [1999, 2001, 2004, 2010, 2012]
    assert (found[2010].price_index, found[2012].price_index, found[2012].pairs) == (None, None, 1)
    assert price_models.house_price_index(spark.createDataFrame([], PRICE_PAID)).count() == 0


@pytest.mark.parametrize("radius", [0, 5, 8, 100, 1003])
def test_local_prices_equal_measuring_every_distance(spark, radius):
    """Places lie close together and on cell borders; one postcode has two places, one is unknown, one has blank coordinates."""
    draw = np.random.default_rng(3)
    spots = [(f"P{i} X", int(x), int(y)) for i, (x, y) in enumerate(draw.integers(-60, 60, (30, 2)))]
    spots += [("p0X", spots[0][1] + radius, spots[0][2]), ("Q", 5000, 5000), ("R", 5000 + radius, 5000), ("S", 5001 + radius, 5000)]
    grid = [dict.fromkeys(POSTCODE_GRID.fieldNames()) | {"postcode": p, "eastings": str(x), "northings": str(y)} for p, x, y in spots]
    grid += [grid[3], grid[0] | {"postcode": "T", "eastings": ""}]
    sold = [(f"P{i % 30}X", 100 + i, 2000 + i % 3) for i in range(90)] + [("R", 7, 2001), ("Q", 9, 2001), ("nowhere", 1, 2001), ("T", 1, 2001)]
    raw = spark.createDataFrame([sale(i, price, f"{year}-05-06", code) for i, (code, price, year) in enumerate(sold)], PRICE_PAID)
    places = defaultdict(list)
    for postcode, x, y in spots:
        places[postcode.replace(" ", "").upper()].append((x, y))
    expected = defaultdict(list)
    for postcode, x, y in spots:
        for code, price, year in sold:
            if any((x - a) ** 2 + (y - b) ** 2 <= radius**2 for a, b in places[code.upper()]):
                expected[postcode, year, x, y].append(price)
    found = price_models.local_price_level(raw, spark.createDataFrame(grid, POSTCODE_GRID), radius).collect()
    assert {(r.postcode, r.year, r.eastings, r.northings): (r.sales, r.mean_price) for r in found} == {
        key: (len(prices), sum(prices) / len(prices)) for key, prices in expected.items()}
    assert len(found) == len(expected)


def test_every_months_sales_can_be_read_again_after_a_stop(spark):
    base = housing.base_sales(spark.createDataFrame([sale(i, 10 + i, "2020-01-01") for i in range(5)], PRICE_PAID))
    lines = [("2024-01", 1, 0, "C", 99), ("2024-01", 2, 0, "C", 10), ("2024-01", 3, 1, "D", 0), ("2024-01", 4, 8, "D", 0),
             ("2024-02", 1, 1, "A", 11), ("2024-02", 2, 2, "C", 50), ("2024-03", 1, 2, "D", 0), ("2024-03", 2, 9, "A", 1)]
    changes = spark.createDataFrame(
        [sale(i, price, "2020-01-01", record_status=status) | {"file_month": month, "line_no": no} for month, no, i, status, price in lines],
        PRICE_CHANGES)
    root = new_run_dir(spark, "history")
    sale_history.publish_months(spark, base, changes.where("file_month < '2024-02'"), root)
    sale_history.publish_months(spark, base, changes, root)
    sale_history.publish_months(spark, base, changes, root)
    versions = sale_history.sale_versions(sale_history.sales_as_of(spark, root), changes).collect()
    held = {(r.transaction_unique_identifier, r.valid_from): (r.valid_to, r.price) for r in versions}
    assert held == {
        ("{0}", None): (None, "10"), ("{1}", None): ("2024-01", "11"), ("{1}", "2024-02"): (None, "11"), ("{2}", None): ("2024-02", "12"),
        ("{2}", "2024-02"): ("2024-03", "50"), ("{3}", None): (None, "13"), ("{4}", None): (None, "14"), ("{9}", "2024-03"): (None, "1")}
    for month in ("", "2024-01", "2024-02", "2024-03"):
        stands = {(r.transaction_unique_identifier, r.price) for r in versions if (r.valid_from or "") <= month and (r.valid_to or "9") > month}
        table = sale_history.sales_as_of(spark, root, month)
        assert {(r.transaction_unique_identifier, r.price) for r in table.collect()} == stands
    with pytest.raises(ValueError):
        sale_history.sales_as_of(spark, root, "2023-12")


def test_sale_files_are_loaded_or_refused_whole(spark, scratch_dir):
    """Odd text, made up for the test, comes through the files; every row lands in exactly one table."""
    odd = ['say "hi"', "a,b", "back\\slash", '\\"', " lead and trail ", "two\nlines", "cr\rlf\r\n", "", None, "#", '"', "é "]
    rows = [sale(i, 5, "2020-02-29", street=text, saon=other) for i, (text, other) in enumerate(zip(odd, odd[::-1]))]
    wrong = {
        "id": [sale("x" * 37, 5, "2020-01-01"), sale("", 5, "2020-01-01", transaction_unique_identifier=None)],
        "price": [sale("p", p, "2020-01-01") for p in ("1e3", "", "2147483648", "5 ", "5\n", "1.0")],
        "date": [sale("d", 1, d) for d in ("2021-02-29", "2020-1-01", "x")] + [sale("d", 1, "", date_of_transfer="2020-01-01")],
        "postcode": [sale("c", 1, "2020-01-01", c) for c in (None, "AB12 3CDE")],
        "id,price,date,postcode": [dict.fromkeys(PRICE_PAID_FIELDS) | {"street": "x"}],
    }
    delivered = spark.createDataFrame([*rows, *[r for group in wrong.values() for r in group]], PRICE_PAID).drop("record_status")
    write_csv(delivered.repartition(3), f"{scratch_dir}/files")
    refused = load_sale_files(spark, f"{scratch_dir}/files", f"{scratch_dir}/tables")
    assert Counter(r.reasons for r in refused.collect()) == {reason: len(group) for reason, group in wrong.items()}
    assert spark.read.parquet(f"{scratch_dir}/tables/quarantine").count() == refused.count()
    loaded = spark.read.parquet(f"{scratch_dir}/tables/sales").collect()
    assert Counter((r.id, r.street, r.saon) for r in loaded) == Counter((str(i), a, b) for i, (a, b) in enumerate(zip(odd, odd[::-1])))
    assert {(r.price, str(r.date), r.postcode) for r in loaded} == {(5, "2020-02-29", "AB12CD")}
