"""Column expressions used by the table builders."""

from starloom.functions.geo import national_grid_to_latlon, utm_to_latlon
from starloom.functions.text import (
    compose_address, decode_country, decode_new_build, decode_property_type,
    decode_tenure, hash_key, normalise_postcode, round_half_up, strip_braces,
    whole_long, whole_number,
)
from starloom.functions.time import (
    calendar_parts, epoch_ms_to_second, epoch_ms_to_ts, parse_date, weekday_number,
)

__all__ = [
    "calendar_parts", "compose_address", "decode_country", "decode_new_build",
    "decode_property_type", "decode_tenure", "epoch_ms_to_second", "epoch_ms_to_ts",
    "hash_key", "national_grid_to_latlon", "normalise_postcode", "parse_date",
    "round_half_up", "strip_braces", "utm_to_latlon", "weekday_number", "whole_long",
    "whole_number",
]
