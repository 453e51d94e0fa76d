"""Housing builders on hand-built edge rows."""

import pytest

from starloom.plans import housing
from starloom.schemas import DISTRICT_CODES, POSTCODE_GRID, PRICE_PAID


def sale(i, price="100", date="2020-01-02 00:00", pc="ab1 2cd", t="D", new="N", ten="F",
         paon="1", saon=None, street="HIGH ST", town="TOWN", district="DIST", cat="A", status="A"):
    return (i, price, date, pc, t, new, ten, paon, saon, street, "", town, district, "COUNTY", cat, status)


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up sales for the test.
    return spark.createDataFrame([
        sale("{A}"), sale("{A}"),                                  # exact copy
        sale("{B}", price="250", date="2021-05-01 00:00", t="X", new=None, ten=None, saon=""),
        sale("{C}", status="C"), sale("{D}", status="D"),
        sale("{E}", cat="B", town="OTHER TOWN"),                    # same address, other town
        sale(None, pc="ZZ9 9ZZ"), sale("{F}", pc=None),
        sale("{G}", street=None, paon=None, saon=None),
    ], PRICE_PAID)


def test_clean_sales_decodes_and_keeps_distinct_rows(raw):
    rows = {r["transaction_unique_identifier"]: r for r in housing.clean_sales(raw).collect()}
    assert set(rows) == {"{A}", "{B}", "{E}", None, "{F}", "{G}"}
    b = rows["{B}"]
    assert (b["property_type"], b["is_new"], b["duration"], b["address"]) == \
        (None, False, "leasehold", "HIGH ST; 1")
    assert rows["{G}"]["address"] == ""


def test_fact_sales_drops_null_ids_and_postcodes(raw):
    rows = {r["id"]: r for r in housing.fact_sales(raw).collect()}
    assert set(rows) == {"A", "B", "E", "G"}
    assert rows["A"]["postcode"] == "AB12CD" and rows["A"]["price"] == 100
    assert (rows["B"]["year"], rows["B"]["month"]) == (2021, 5)


def test_property_dimension_merges_namesakes_and_drops_empty(raw):
    rows = {r["address"]: r for r in housing.dim_property(raw).collect()}
    assert set(rows) == {"HIGH ST; 1"}
    assert rows["HIGH ST; 1"]["property_type"] is None  # the latest sale, {B}, has type X


def test_property_ids_number_combinations_nulls_first(raw):
    rows = {r["id"]: r["property_id"] for r in housing.assign_property_ids(raw).collect()}
    assert rows["B"] == 1 and rows["A"] == rows["E"] == rows["G"] == 2


def test_standard_sales_only(raw):
    ids = {r["transaction_unique_identifier"] for r in housing.standard_sales_only(raw).collect()}
    assert "{E}" not in ids and "{C}" not in ids and "{A}" in ids


def test_postcode_dimension_edges(spark):
    # Made-up postcode rows and district names for the test.
    grid = spark.createDataFrame([
        (" ab1  2cd\t", "10", "530000", "180000", "E92000001", "", "", "", "D1", ""),
        ("XY9 9XY", "10", "99999", "5000", "W92000004", "", "", "", "D2", ""),
        ("QQ1 1QQ", "90", "", "", "S92000003", "", "", "", "D1", ""),
        ("NN1 1NN", "10", "300000", "400000", "N92000002", "", "", "", "D9", ""),
        ("KK1 1KK", "10", "300000", "400000", "X92000002", "", "", "", "D1", ""),
    ], POSTCODE_GRID)
    districts = spark.createDataFrame([("Old Name", "D1"), ("Second", "D2"), ("New Name", "D1")],
                                      DISTRICT_CODES)
    rows = {r["code"]: r for r in housing.dim_postcode(grid, districts).collect()}
    assert set(rows) == {"AB12CD", "XY99XY"}
    assert rows["AB12CD"]["district"] == "New Name" and rows["AB12CD"]["country"] == "England"
    assert rows["XY99XY"]["country"] == "Wales"
    utm = {r["postcode"] for r in housing.postcode_latlon_utm(grid).collect()}
    assert utm == {" ab1  2cd\t", "NN1 1NN", "KK1 1KK"}


def test_change_files_in_order(spark, raw):
    from starloom.schemas import PRICE_CHANGES
    base = housing.base_sales(raw)
    # Made-up change lines: B changed then deleted in one month, A re-priced twice.
    ch = spark.createDataFrame([
        sale("{B}", price="300", status="C") + ("2024-01", 1),
        sale("{B}", status="D") + ("2024-01", 2),
        sale("{A}", price="111", status="C") + ("2024-01", 3),
        sale("{A}", price="222", status="C") + ("2024-02", 1),
        sale("{N}", price="5", status="A") + ("2024-02", 2),
        sale("{Q}", status="D") + ("2024-02", 3),
    ], PRICE_CHANGES)
    jan = {r["transaction_unique_identifier"]: r["price"]
           for r in housing.apply_month(base, ch, "2024-01").collect()}
    assert "{B}" not in jan and jan["{A}"] == "111"
    final = {r["transaction_unique_identifier"]: r["price"]
             for r in housing.replay_changes(base, ch, housing.change_months(ch)).collect()}
    step = housing.apply_month(housing.apply_month(base, ch, "2024-01"), ch, "2024-02")
    assert final == {r["transaction_unique_identifier"]: r["price"] for r in step.collect()}
    assert final["{A}"] == "222" and final["{N}"] == "5" and "{Q}" not in final
