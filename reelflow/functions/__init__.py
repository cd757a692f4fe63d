"""Column functions: reading numbers, dates and JSON arrays out of raw text, and name keys."""

from reelflow.functions.parse import (
    json_array,
    json_elements,
    json_readable,
    read_date,
    read_decimal,
    read_float,
    read_int,
    trimmed,
)
from reelflow.functions.text import name_key
