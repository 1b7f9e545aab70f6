"""Column expressions that turn raw export text into typed values.

Raw exports carry every value as text. Times come as ``YYYY-MM-DD``, optionally
followed by ``' '`` or ``'T'`` and ``HH:MM:SS``, an optional fraction of up to six
digits and an optional ``Z``; all of them are UTC. Anything else (``N/A``,
``31/12/2024 10:00``, ``2024-02-30 10:00:00``, blanks) becomes NULL instead of
failing the job. All work stays inside Spark expressions (whole-stage codegen).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text, after trimming spaces: a date, then optionally a separator,
# a clock time, a fraction of up to six digits and a trailing Z.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?)?$"

# Accepted date text, after trimming spaces: a date followed by nothing, or by
# ' ' or 'T' and anything at all.
DATE_PREFIX_TEXT = r"(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse export time text as a UTC instant; NULL when it is not valid.

    The text is validated by shape, then rewritten to a canonical
    ``YYYY-MM-DD HH:MM:SS[.ffffff]Z`` string so the cast does not depend on the
    session time zone; the cast itself rejects impossible calendar dates and
    clock times.
    """
    s = F.trim(_col(text))
    # Once the shape is known, length 10 means a bare date and a final Z is the zone.
    canonical = (F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00Z")))
                 .when(s.endswith("Z"), s)
                 .otherwise(F.concat(s, F.lit("Z"))))
    return F.when(s.rlike(TIMESTAMP_TEXT), canonical.try_cast("timestamp"))


def parse_leading_date(text: Column | str) -> Column:
    """Read the leading ``YYYY-MM-DD`` of a text as a date; NULL when not valid."""
    s = F.trim(_col(text))
    return F.when(s.rlike(DATE_PREFIX_TEXT), F.substring(s, 1, 10).try_cast("date"))


def normalize_code(code: Column | str) -> Column:
    """Canonical spelling of a country code: surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(_col(code), r"^\s+|\s+$", ""))


def country_or_other(code: Column | str) -> Column:
    """A missing country of origin is reported as ``OTHER``; other values stay as given."""
    return F.coalesce(_col(code), F.lit("OTHER"))
