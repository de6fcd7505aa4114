"""Column expressions used by the operators and jobs."""

from lakeshore.functions.dates import (OPEN_END, combine_date_time, duration_seconds, is_open, parse_date,
                                       parse_timestamp, shift_date, tenure_days, tenure_years, time_parts)
from lakeshore.functions.json import (is_object, json_array_items, json_fragment, json_kind, json_string,
                                      json_typed, parse)
from lakeshore.functions.numeric import (bucketize, cents_to_units, classify, clip_lower, fill_null, flag_any,
                                         rounded_ratio, weighted_score)
from lakeshore.functions.text import (coerce_numeric, map_values, normalize_text, parse_boolean, parse_double,
                                      parse_iso_date, strip_spaces)

__all__ = [
    "OPEN_END", "combine_date_time", "duration_seconds", "is_open", "parse_date", "parse_timestamp",
    "shift_date", "tenure_days", "tenure_years", "time_parts", "is_object", "json_array_items",
    "json_fragment", "json_kind", "json_string", "json_typed", "parse", "bucketize", "cents_to_units",
    "classify", "clip_lower", "fill_null", "flag_any", "rounded_ratio", "weighted_score", "coerce_numeric",
    "map_values", "normalize_text", "parse_boolean", "parse_double", "parse_iso_date", "strip_spaces",
]
