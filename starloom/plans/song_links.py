"""Linking played songs to the catalog despite misspellings and slightly different lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.music import plays
from starloom.session import new_run_dir

# Seconds by which a played length may differ from the catalog's duration.
TOLERANCE = 0.5


def _plain(name: str) -> Column:
    """Lower case, no white space at the ends, each run of it inside as one blank."""
    return F.btrim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _text() -> Column:
    """Both names in one text: it takes no more edits than the two names together."""
    return F.concat("by", F.lit("\n"), "name")


def _part(text: Column, length: Column, number: Column, parts: int, shift: Column) -> Column:
    """Of a text of ``length`` cut into equal ``parts``, where part ``number`` lies, moved by ``shift``."""
    start = F.floor(length * number / parts).cast("int")
    size = F.floor(length * (number + 1) / parts).cast("int") - start
    inside = (start + shift >= 0) & (start + shift + size <= F.length(text))
    return F.when(inside, F.substring(text, start + shift + 1, size))


def _catalog_keys(catalog: DataFrame, max_edits: int) -> DataFrame:
    """One row per catalog song and part of its text."""
    parts = max_edits + 1
    rows = catalog.withColumn("part", F.explode(F.array(*[F.lit(i) for i in range(parts)])))
    length = F.length(_text())
    return rows.withColumn("key", F.xxhash64(
        length, "part", F.floor("duration"), _part(_text(), length, F.col("part"), parts, F.lit(0)))).drop("part")


def _played_keys(played: DataFrame, max_edits: int) -> DataFrame:
    """The keys under which a similar enough catalog song must have one of its parts.

    Of ``max_edits`` + 1 parts some part i (from 0) is untouched, with at most
    i edits before it and at most ``max_edits`` - i after it.  That limits how
    far the part can have moved.  A song with an exact match has one idle key.
    """
    tries = [
        (grown, i, shift)
        for grown in range(-max_edits, max_edits + 1) for i in range(max_edits + 1) for shift in range(-i, i + 1)
        if abs(shift + grown) <= max_edits - i
    ]
    places = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("grown", "part", "shift"), t)]) for t in tries])
    seconds = F.array_distinct(F.array(F.floor(F.col("length") - TOLERANCE), F.floor(F.col("length") + TOLERANCE)))
    length = F.length(_text()) + F.col("at.grown")
    part = _part(_text(), length, F.col("at.part"), max_edits + 1, F.col("at.shift"))
    found = played.withColumn("at", F.explode(F.when(F.col("exact").isNull(), places).otherwise(F.slice(places, 1, 1))))
    found = found.withColumn("second", F.explode(F.when(F.col("exact").isNull(), seconds).otherwise(F.slice(seconds, 1, 1))))
    return found.withColumn("key", F.xxhash64(length, "at.part", "second", part)).drop("at", "second")


def link_plays_to_catalog(log: DataFrame, songs: DataFrame, max_edits: int = 2) -> DataFrame:
    """One row per played (song, artist, length): its plays and the catalog song that it most likely is.

    A catalog song qualifies within half a second and ``max_edits`` inserted,
    deleted or replaced characters in title and artist together; fewest edits
    win, then the nearest duration, then the least ids.  Plays are counted per
    song first and exact matches found by a plain join.  Only what is left
    looks for misspellings, by parts of the text that must have stayed equal,
    so no song is compared with the whole catalog.  The many parts are moved
    with short numbers; the texts follow once per pair that shares one.
    """
    played = plays(log, ["song", "artist", "length"]).where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL")
    played = played.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    ids = F.struct(F.col("song_id").isNull().alias("no_song"), "song_id", F.col("artist_id").isNull().alias("no_artist"), "artist_id")
    catalog = songs.where("title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL").groupBy(
        _plain("title").alias("name"), _plain("artist_name").alias("by"), "duration").agg(F.min(ids).alias("ids"))

    exact = catalog.select("name", "by", F.col("duration").alias("seconds"), F.col("ids").alias("exact"))
    played = played.withColumns({"name": _plain("song"), "by": _plain("artist"), "seconds": F.col("length")})
    played = played.join(exact, ["name", "by", "seconds"], "left").drop("seconds")

    # short numbers stand for the songs; should two share one, comparing the texts tells them apart
    spark, path = log.sparkSession, new_run_dir(log.sparkSession, "song_links")
    played.withColumn("played_id", F.xxhash64("song", "artist", "length")).write.parquet(f"{path}/played")
    catalog.withColumn("catalog_id", F.xxhash64("name", "by", "duration")).write.parquet(f"{path}/catalog")
    played, catalog = (spark.read.parquet(f"{path}/{name}") for name in ("played", "catalog"))
    asked = played.where("exact IS NULL")
    keys = _played_keys(asked, max_edits).select("key", "played_id").hint("merge")
    pairs = keys.join(_catalog_keys(catalog, max_edits).select("key", "catalog_id"), "key").select("played_id", "catalog_id").distinct()

    asked = asked.select("played_id", "song", "artist", "length", "name", "by").alias("p")
    met = pairs.join(asked, "played_id").join(catalog.alias("c"), "catalog_id")
    gap = F.abs(F.col("c.duration") - F.col("p.length"))
    edits = [F.levenshtein(f"p.{n}", f"c.{n}", max_edits) for n in ("name", "by")]
    met = met.where((gap <= TOLERANCE) & (edits[0] >= 0) & (edits[1] >= 0) & (edits[0] + edits[1] <= max_edits))
    best = F.struct((edits[0] + edits[1]).alias("edits"), gap.alias("gap"), F.col("c.ids").alias("ids"))
    linked = played.join(met.groupBy("song", "artist", "length").agg(F.min(best).alias("best")), ["song", "artist", "length"], "left")
    found = F.coalesce("exact", "best.ids")
    return linked.select("song", "artist", "length", "plays", found["song_id"].alias("song_id"), found["artist_id"].alias("artist_id"),
                         F.when(F.col("exact").isNotNull(), 0).otherwise(F.col("best.edits")).alias("edits"))
