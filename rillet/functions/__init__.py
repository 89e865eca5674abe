"""Column expressions: everything here is a native Spark expression (no Python UDFs)."""
from rillet.functions.text import (all_of, clean_county, is_missing, join_label, nan_to_null,
                                   non_blank, row_greatest)
from rillet.functions.time import (JULIAN_UNIX_EPOCH, calendar_parts, date_text, day_of_week,
                                   from_epoch_millis, from_epoch_whole_seconds, from_julian_day,
                                   whole_seconds)
from rillet.functions.util import as_col

__all__ = [
    "JULIAN_UNIX_EPOCH", "all_of", "as_col", "calendar_parts", "clean_county", "date_text",
    "day_of_week", "from_epoch_millis", "from_epoch_whole_seconds", "from_julian_day",
    "is_missing", "join_label", "nan_to_null", "non_blank", "row_greatest",
     "whole_seconds",
]
