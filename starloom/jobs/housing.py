"""Housing jobs: each reads the raw tables under ``data_dir`` and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import housing, housing_reports, price_models, sale_history, valuation
from starloom.session import new_run_dir, use_utc
from starloom.sinks.tables import switch_table
from starloom.sources.files import read_table


def _raw(spark: SparkSession, data_dir: str, name: str = "price_paid") -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales, decoded and with a composed address."""
    return housing.clean_sales(_raw(spark, data_dir))


def standard_sales_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current standard-price sales, all sixteen fields."""
    return housing.standard_sales_only(_raw(spark, data_dir))


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property dimension, one row per address."""
    return housing.dim_property(_raw(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over sale dates."""
    return housing.dim_date(_raw(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale fact, one row per id."""
    return housing.fact_sales(_raw(spark, data_dir))


def assign_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with the number of their (type, new-build, tenure) combination."""
    return housing.assign_property_ids(_raw(spark, data_dir))


def dim_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode dimension with district, country and WGS84 coordinates."""
    return housing.dim_postcode(_raw(spark, data_dir, "postcode_grid"),
                                _raw(spark, data_dir, "district_codes"))


def postcode_latlon_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """WGS84 coordinates of postcodes from British grid references."""
    return housing.postcode_latlon_grid(_raw(spark, data_dir, "postcode_grid"))


def postcode_latlon_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of postcodes read as UTM zone 30 north."""
    return housing.postcode_latlon_utm(_raw(spark, data_dir, "postcode_grid"))


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales widened with their postcode's district, country and coordinates."""
    return housing.sales_star_view(_raw(spark, data_dir), _raw(spark, data_dir, "postcode_grid"),
                                   _raw(spark, data_dir, "district_codes"))


def monthly_sales_changes(spark: SparkSession, data_dir: str, file_month: str = "2024-01") -> DataFrame:
    """Write the sales table after one month's change file, switch to it and return it."""
    changed = housing.apply_month(housing.base_sales(_raw(spark, data_dir)),
                                  _raw(spark, data_dir, "price_changes"), file_month)
    return switch_table(changed, new_run_dir(spark, "monthly_sales_changes"), "sales", 1)


def replay_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after every month's change file, in month order."""
    changes = _raw(spark, data_dir, "price_changes")
    return housing.replay_changes(housing.base_sales(_raw(spark, data_dir)), changes,
                                  housing.change_months(changes))


def sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales table for every month's change file; return each sale's versions and their months."""
    base, changes = housing.base_sales(_raw(spark, data_dir)), _raw(spark, data_dir, "price_changes")
    root = new_run_dir(spark, "sale_versions")
    sale_history.publish_months(spark, base, changes, root)
    return sale_history.sale_versions(sale_history.sales_as_of(spark, root), changes)


def house_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index from repeat sales of the same property."""
    return price_models.house_price_index(_raw(spark, data_dir))


def local_price_level(spark: SparkSession, data_dir: str, radius: int = 10_000) -> DataFrame:
    """Sales and mean price within ``radius`` metres of every postcode, per year."""
    return price_models.local_price_level(_raw(spark, data_dir), _raw(spark, data_dir, "postcode_grid"), radius)


def district_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write district prices as of every monthly change file; return the figures that each file revised."""
    return sale_history.publish_district_prices(housing.base_sales(_raw(spark, data_dir)), _raw(spark, data_dir, "price_changes"),
                                                new_run_dir(spark, "district_price_revisions"))


def comparable_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest sales of the same property type in the year before each sale."""
    return valuation.comparable_sales(_raw(spark, data_dir), _raw(spark, data_dir, "postcode_grid"),
                                      new_run_dir(spark, "comparable_sales"), k)


def estimate_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and estimated price of every sale of the latest year."""
    return valuation.estimate_sale_prices(_raw(spark, data_dir), new_run_dir(spark, "estimate_sale_prices"))


def avg_price_by_area(spark: SparkSession, data_dir: str, area: str = "district") -> DataFrame:
    """Sales, mean price and mean grid position per area and year."""
    return housing_reports.avg_price_by_area(
        _raw(spark, data_dir), _raw(spark, data_dir, "postcode_grid"),
        _raw(spark, data_dir, "district_codes"), area)


def price_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of mean price per district."""
    return housing_reports.price_change_by_area(
        _raw(spark, data_dir), _raw(spark, data_dir, "postcode_grid"),
        _raw(spark, data_dir, "district_codes"))


def sales_volume_by_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and value by property type and new-build flag."""
    return housing_reports.sales_volume_by_type_month(_raw(spark, data_dir))


def new_build_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new builds per district (as written) and year."""
    return housing_reports.new_build_share_by_district(_raw(spark, data_dir))


def district_price_ranking(spark: SparkSession, data_dir: str, k: int = 5,
                           min_sales: int = 10) -> DataFrame:
    """Top districts by mean price in each year."""
    return housing_reports.district_price_ranking(_raw(spark, data_dir), k, min_sales)


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties sold more than once, first and last sale."""
    return housing_reports.repeat_sales(_raw(spark, data_dir))


def approx_median_price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile prices per district and year."""
    return housing_reports.approx_median_price_by_district(_raw(spark, data_dir))


def housing_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write, load and gate the housing star; return the loaded sale fact."""
    return housing.housing_star(spark, _raw(spark, data_dir), _raw(spark, data_dir, "postcode_grid"),
                                _raw(spark, data_dir, "district_codes"),
                                new_run_dir(spark, "housing_star"))


def avg_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country view of the price map: sales, mean price and position per country and year."""
    return avg_price_by_area(spark, data_dir, area="country")


def change_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change-file month: lines by status, ids touched, unknown change targets."""
    return housing_reports.change_file_summary(_raw(spark, data_dir),
                                               _raw(spark, data_dir, "price_changes"))


def postcode_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale year: how many sales find their postcode in the directory."""
    return housing_reports.postcode_match_rate(_raw(spark, data_dir),
                                               _raw(spark, data_dir, "postcode_grid"))
