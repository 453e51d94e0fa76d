"""Declared schemas of the raw inputs and of the star tables.

Raw inputs are read with these schemas rather than inferred, so a job's
column types never depend on the data that happens to arrive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Song catalog: one JSON object per file.
SONG_RECORDS = _struct([
    ("song_id", StringType()), ("num_songs", IntegerType()), ("title", StringType()),
    ("artist_id", StringType()), ("artist_name", StringType()),
    ("artist_location", StringType()), ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()), ("duration", DoubleType()), ("year", IntegerType()),
])

# Activity log: one JSON record per line; ts and registration are epoch ms.
PLAY_LOG = _struct([
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()),
    ("gender", StringType()), ("itemInSession", IntegerType()), ("lastName", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("sessionId", LongType()), ("song", StringType()), ("status", IntegerType()),
    ("ts", LongType()), ("userAgent", StringType()), ("userId", StringType()),
    ("source_file", StringType()),
])

# Event export: every field text, plus where the line came from.
PLAY_CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]
PLAY_CSV = _struct([(n, StringType()) for n in PLAY_CSV_FIELDS]
                   + [("source_file", StringType()), ("line_no", IntegerType())])

# House sales: the sixteen fields of the headerless price-paid file, all text.
PRICE_PAID_FIELDS = [
    "transaction_unique_identifier", "price", "date_of_transfer", "postcode",
    "property_type", "old_new", "duration", "paon", "saon", "street", "locality",
    "town_city", "district", "county", "ppd_category_type", "record_status",
]
PRICE_PAID = _struct([(n, StringType()) for n in PRICE_PAID_FIELDS])

# Monthly change files: the same fields plus the file month and line number.
PRICE_CHANGES = _struct([(n, StringType()) for n in PRICE_PAID_FIELDS]
                        + [("file_month", StringType()), ("line_no", IntegerType())])

# Postcode directory: ten text fields, headerless.
POSTCODE_GRID_FIELDS = [
    "postcode", "positional_quality_indicator", "eastings", "northings", "country_code",
    "nhs_regional_ha_code", "nhs_ha_code", "admin_county_code", "admin_district_code",
    "admin_ward_code",
]
POSTCODE_GRID = _struct([(n, StringType()) for n in POSTCODE_GRID_FIELDS])

# District names: name first, code second.
DISTRICT_CODES = _struct([("district_name", StringType()), ("district_code", StringType())])

RAW_TABLES = {
    "song_records": SONG_RECORDS,
    "play_log": PLAY_LOG,
    "play_csv": PLAY_CSV,
    "price_paid": PRICE_PAID,
    "price_changes": PRICE_CHANGES,
    "postcode_grid": POSTCODE_GRID,
    "district_codes": DISTRICT_CODES,
}

# Star tables written by the music loads.
SONGPLAYS = _struct([
    ("songplay_id", StringType()), ("start_time", TimestampType()), ("user_id", StringType()),
    ("level", StringType()), ("song_id", StringType()), ("artist_id", StringType()),
    ("session_id", LongType()), ("item_in_session", IntegerType()),
    ("location", StringType()), ("user_agent", StringType()),
])
USERS = _struct([
    ("user_id", StringType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("level", StringType()),
])
SONGS = _struct([
    ("song_id", StringType()), ("title", StringType()), ("artist_id", StringType()),
    ("year", IntegerType()), ("duration", DoubleType()),
])
ARTISTS = _struct([
    ("artist_id", StringType()), ("name", StringType()), ("location", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
])
TIME = _struct([
    ("start_time", TimestampType()), ("hour", IntegerType()), ("day", IntegerType()),
    ("week", IntegerType()), ("month", IntegerType()), ("year", IntegerType()),
    ("weekday", IntegerType()),
])

# Star tables written by the housing load.
SALE = _struct([
    ("id", StringType()), ("price", IntegerType()), ("date", DateType()),
    ("property_id", LongType()), ("postcode", StringType()), ("address", StringType()),
    ("year", IntegerType()), ("month", IntegerType()),
])
PROPERTY = _struct([
    ("address", StringType()), ("property_type", StringType()), ("is_new", BooleanType()),
    ("duration", StringType()),
])
PROPERTY_TYPES = _struct([
    ("property_id", LongType()), ("property_type", StringType()), ("is_new", BooleanType()),
    ("duration", StringType()),
])
DATE_DIM = _struct([
    ("date", DateType()), ("year", IntegerType()), ("month", IntegerType()),
    ("day", IntegerType()), ("week", IntegerType()), ("weekday", IntegerType()),
])
POSTCODE = _struct([
    ("code", StringType()), ("district", StringType()), ("country", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
])

# Typed extract of the event export used by the keyed tables.
PLAY_EXTRACT = _struct([
    ("artist", StringType()), ("first_name", StringType()), ("gender", StringType()),
    ("item_in_session", IntegerType()), ("last_name", StringType()),
    ("length", FloatType()), ("level", StringType()), ("location", StringType()),
    ("session_id", LongType()), ("song", StringType()), ("user_id", LongType()),
])

# Typed staging copy of the activity log, in snake_case.
STAGED_LOG = _struct([
    ("artist", StringType()), ("auth", StringType()), ("first_name", StringType()),
    ("gender", StringType()), ("item_in_session", IntegerType()), ("last_name", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("session_id", LongType()), ("song", StringType()), ("status", IntegerType()),
    ("ts", LongType()), ("user_agent", StringType()), ("user_id", StringType()),
])

# Typed staging copy of the song catalog (fields matched by name).
STAGED_SONGS = _struct([
    ("num_songs", IntegerType()), ("artist_id", StringType()), ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()), ("artist_location", StringType()),
    ("artist_name", StringType()), ("song_id", StringType()), ("title", StringType()),
    ("duration", DoubleType()), ("year", IntegerType()),
])

# Songplays keyed by integer ids (staged and row-wise loads).
SONGPLAYS_NUMBERED = _struct([
    ("songplay_id", LongType()), ("start_time", TimestampType()), ("user_id", StringType()),
    ("level", StringType()), ("song_id", StringType()), ("artist_id", StringType()),
    ("session_id", LongType()), ("item_in_session", IntegerType()),
    ("location", StringType()), ("user_agent", StringType()),
])

# Songplays of the batch-by-batch load: start_time stays epoch milliseconds.
SONGPLAYS_EPOCH = _struct([
    ("songplay_id", LongType()), ("start_time", LongType()), ("user_id", StringType()),
    ("level", StringType()), ("song_id", StringType()), ("artist_id", StringType()),
    ("session_id", LongType()), ("item_in_session", IntegerType()),
    ("location", StringType()), ("user_agent", StringType()),
])

# The file-by-file load: its ledger, and the rows that its batches prepare for each file.
FILE_LEDGER = _struct([
    ("source_file", StringType()), ("file_no", IntegerType()), ("events", LongType()),
    ("plays", LongType()), ("new_users", LongType()), ("songplays_total", LongType()),
    ("users_total", LongType()), ("batch", IntegerType()),
])
_PREPARED = [("batch", IntegerType()), ("file_no", IntegerType())]
FILE_PLAYS = _struct([(f.name, f.dataType) for f in SONGPLAYS_EPOCH if f.name != "songplay_id"] + _PREPARED)
_PLAY_ORDER = [("ts", LongType()), ("sessionId", LongType()), ("itemInSession", IntegerType())]
FILE_USERS = _struct([(f.name, f.dataType) for f in USERS]
                     + [(f"{edge}_{n}", t) for edge in ("first", "last") for n, t in _PLAY_ORDER] + _PREPARED)

# The users table after each monthly load.
USER_LOADS = _struct([(f.name, f.dataType) for f in USERS] + _PLAY_ORDER + [("load_month", StringType())])

# The typed sale table that delivered sale files are loaded into.
LOADED_SALES = _struct([
    ("id", StringType()), ("price", IntegerType()), ("date", DateType()), ("postcode", StringType()),
] + [(n, StringType()) for n in PRICE_PAID_FIELDS[4:15]])
