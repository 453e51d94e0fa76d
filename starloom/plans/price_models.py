"""Price levels that averages by district can't give: an index of like-for-like sales, and prices around a place."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import is_whole_number, normalise_postcode
from starloom.functions.time import parse_date
from starloom.plans.housing import current_sales

# So many places of a tile are measured in one task, and so many distances at a time.
TILE_PLACES = 8192
DISTANCES = 1 << 21
# Bits of the lower half of a value.
HALF = 31


def priced_sales(raw: DataFrame) -> DataFrame:
    """Current sales with a whole-number price and a valid date, as price, date, postcode and address fields."""
    price = F.when(is_whole_number("price"), F.col("price")).try_cast("bigint")
    return current_sales(raw).select(
        price.alias("price"), parse_date("date_of_transfer").alias("date"), normalise_postcode("postcode").alias("postcode"),
        "paon", F.coalesce("saon", F.lit("")).alias("saon"), "street",
    ).where("price IS NOT NULL AND date IS NOT NULL")


# ---------------------------------------------------------------- repeat sales
def repeat_sale_pairs(raw: DataFrame) -> DataFrame:
    """Per pair of years: how many properties were sold in both and in no sale between, and their summed log price ratio."""
    sales = priced_sales(raw).where("price > 0 AND postcode IS NOT NULL AND street IS NOT NULL")
    home = Window.partitionBy("postcode", "paon", "saon", "street").orderBy("date", "price")
    pairs = sales.select(
        F.year("date").alias("later"), F.lag(F.year("date")).over(home).alias("earlier"),
        (F.log("price") - F.log(F.lag("price").over(home))).alias("ratio"),
    )
    return pairs.where("earlier != later").groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("pairs"), F.sum("ratio").alias("ratio"))


def year_levels(earlier: list[int], later: list[int], pairs: list[int], ratios: list[float]) -> dict[int, float | None]:
    """Least-squares log price level of every year; the first year is 0, years that no pairs link to it are None."""
    years = sorted({*earlier, *later})
    place = {year: i for i, year in enumerate(years)}
    weights, sums = np.zeros((len(years), len(years))), np.zeros(len(years))
    for a, b, n, ratio in zip(earlier, later, pairs, ratios):
        i, j = place[a], place[b]
        weights[[i, j], [i, j]] += n
        weights[[i, j], [j, i]] -= n
        sums[[i, j]] += -ratio, ratio
    linked, found = {0}, [0] if years else []
    for i in found:
        new = set(np.flatnonzero(weights[i]).tolist()) - linked
        linked |= new
        found += new
    known = sorted(linked)[1:]
    levels = dict(zip(known, np.linalg.solve(weights[np.ix_(known, known)], sums[known]).tolist())) if known else {}
    return {year: 0.0 if i == 0 else levels.get(i) for year, i in place.items()}


def house_price_index(raw: DataFrame) -> DataFrame:
    """Price index per year (the first is 100) from neighbouring sales of the same property in different years.

    Only one row per pair of years reaches the driver, whatever the number of sales.
    """
    counted = repeat_sale_pairs(raw).toArrow().sort_by([("earlier", "ascending"), ("later", "ascending")]).to_pydict()
    levels = year_levels(*(counted[name] for name in ("earlier", "later", "pairs", "ratio")))
    pairs = dict.fromkeys(levels, 0)
    for name in ("earlier", "later"):
        for year, n in zip(counted[name], counted["pairs"]):
            pairs[year] += n
    rows = [(year, None if level is None else float(100 * np.exp(level)), pairs[year]) for year, level in levels.items()]
    return raw.sparkSession.createDataFrame(rows, "year int, price_index double, pairs bigint")


# ---------------------------------------------------------------- prices around a place
def _tile(metres: str, side: int, shift: int = 0) -> Column:
    return F.floor((F.col(metres).cast("bigint") + F.lit(shift)) / F.lit(side))


def _sums_around(places: pa.Table, spots: pa.Table, radius: int) -> pa.Table:
    """Sales and their value within ``radius`` of each of the places, per year; a code with several spots counts once."""
    spots = spots.sort_by("code")
    code = spots["code"].to_numpy()
    starts = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
    years = spots["years"].combine_chunks().take(pa.array(starts))
    rows, sums = np.repeat(np.arange(len(starts)), pc.list_value_length(years).to_numpy()), years.flatten()
    year, column = np.unique(sums.field("year").to_numpy(), return_inverse=True)
    # doubles add whole numbers exactly below 2 ** 53, so values are added in two halves
    value = sums.field("value").to_numpy()
    known = np.zeros((3, len(starts), len(year)))
    known[:, rows, column] = sums.field("sales").to_numpy(), value >> HALF, value & ((1 << HALF) - 1)
    known = np.concatenate(known, axis=1)

    x, y, px, py = (t[c].to_numpy().astype("int64") for t, c in ((spots, "x"), (spots, "y"), (places, "eastings"), (places, "northings")))
    step, found = max(1, DISTANCES // max(1, len(x))), []
    for i in range(0, len(px) if len(x) else 0, step):
        near = (px[i:i + step, None] - x) ** 2 + (py[i:i + step, None] - y) ** 2 <= radius * radius
        near = near if len(starts) == len(x) else np.logical_or.reduceat(near, starts, axis=1)
        sales, high, low = np.split((near.astype("float64") @ known).astype("int64"), 3, axis=1)
        at = np.nonzero(sales)
        found.append((at[0] + i, year[at[1]], sales[at], (high[at] << HALF) + low[at]))
    place, year, sales, value = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, "int64")] * 4
    picked = places.take(pa.array(place))
    return pa.table({"postcode": picked["postcode"], "year": pa.array(year, pa.int32()), "eastings": picked["eastings"],
                     "northings": picked["northings"], "sales": sales, "value": value})


def local_price_level(raw: DataFrame, grid: DataFrame, radius: int = 10_000) -> DataFrame:
    """Sales and mean price within ``radius`` metres of every place, per year.

    Sales are summed per postcode and year.  The map is cut into square tiles;
    each gets its places and the postcodes near enough to count for one of
    them, and measures them against each other.  Places of a crowded tile are
    dealt over several tasks.  A postcode with several places counts once.
    """
    side = max(1, 2 * radius)
    whole = [F.when(is_whole_number(c), F.col(c)).try_cast("int").alias(c) for c in ("eastings", "northings")]
    places = grid.select("postcode", normalise_postcode("postcode").alias("code"), *whole)
    places = places.where("eastings IS NOT NULL AND northings IS NOT NULL").distinct()
    sums = priced_sales(raw).groupBy(F.col("postcode").alias("code"), F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("value"))
    sums = sums.where("code IS NOT NULL").groupBy("code").agg(F.collect_list(F.struct("year", "sales", "value")).alias("years"))
    spots = places.select("code", F.col("eastings").alias("x"), F.col("northings").alias("y")).distinct()
    for tile, own in (("tx", "x"), ("ty", "y")):
        spots = spots.withColumn(tile, F.explode(F.sequence(_tile(own, side, -radius), _tile(own, side, radius))))

    places = places.select("postcode", "eastings", "northings", _tile("eastings", side).alias("tx"), _tile("northings", side).alias("ty"))
    tiles = places.groupBy("tx", "ty").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE_PLACES)).alias("parts"))
    # joined by sorting: all of these grow with the places or the sales
    places = places.join(tiles.hint("merge"), ["tx", "ty"]).withColumn("part", F.pmod(F.xxhash64("postcode"), "parts")).drop("parts")
    spots = spots.join(tiles.hint("merge"), ["tx", "ty"]).join(sums.hint("merge"), "code")
    spots = spots.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    tile = ["tx", "ty", "part"]
    found = places.groupBy(*tile).cogroup(spots.groupBy(*tile)).applyInArrow(
        lambda near, known: _sums_around(near, known, radius),
        "postcode string, year int, eastings int, northings int, sales bigint, value bigint")
    return found.select("postcode", "year", "eastings", "northings", "sales", (F.col("value") / F.col("sales")).cast("double").alias("mean_price"))
