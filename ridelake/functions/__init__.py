"""Column-level building blocks shared by the operators."""

from ridelake.functions.parsing import (
    country_or_other,
    normalize_code,
    parse_leading_date,
    parse_utc_timestamp,
)

__all__ = ["country_or_other", "normalize_code", "parse_leading_date", "parse_utc_timestamp"]
