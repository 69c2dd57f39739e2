"""Column expressions shared by the loaders, marts and analyses.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A 24-hour clock time 'HH:mm:ss'.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A calendar date 'yyyy-MM-dd' (day validity is checked by parsing).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A lap time 'M:SS.mmm'.
LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def snake_case(name: str) -> str:
    """camelCase to snake_case: ``fastestLapSpeed`` -> ``fastest_lap_speed``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def with_lineage(df: DataFrame, data_source: str, file_date: str, now=None) -> DataFrame:
    """Add the three lineage columns every processed row carries.

    ``now`` fixes ``ingested_date`` (a ``datetime`` or a Column); by default it is
    the query's start time, one value for the whole load.
    """
    if now is None:
        ingested = F.current_timestamp()
    elif isinstance(now, Column):
        ingested = now
    else:
        ingested = F.lit(now).cast("timestamp")
    return df.withColumns(
        {
            "data_source": F.lit(data_source).cast("string"),
            "file_date": F.lit(file_date).cast("string"),
            "ingested_date": ingested,
        }
    )


def race_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Race start as a UTC instant from a DATE and an 'HH:mm:ss' text.

    A null, empty, ``\\N`` or otherwise malformed time gives null instead of an
    error, so a race is never lost to its start time.  The instant is built in
    UTC whatever the session time zone is.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    ok = t.rlike(CLOCK_PATTERN) & d.isNotNull()
    return F.when(
        ok,
        F.make_timestamp(
            F.year(d),
            F.month(d),
            F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("decimal(8,6)"),
            F.lit("UTC"),
        ),
    )


def full_name(name_struct: Column | str) -> Column:
    """'forename surname' from a name struct; null when either part is null."""
    s = F.col(name_struct) if isinstance(name_struct, str) else name_struct
    return F.concat(s.getField("forename"), F.lit(" "), s.getField("surname"))


def valid_date_text(c: Column | str) -> Column:
    """True when the text is a real calendar date written 'yyyy-MM-dd'."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def date_or_null(c: Column | str) -> Column:
    """DATE from valid 'yyyy-MM-dd' text, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(valid_date_text(c), F.try_to_date(c, "yyyy-MM-dd"))


def valid_clock_text(c: Column | str) -> Column:
    """True when the text is a 24-hour 'HH:mm:ss' time."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(CLOCK_PATTERN)


def lap_ms(c: Column | str) -> Column:
    """Milliseconds from a lap time 'M:SS.mmm'; null for null, '' or other text."""
    c = F.col(c) if isinstance(c, str) else c
    ok = c.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1).cast("bigint")
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2).cast("bigint")
    millis = F.regexp_extract(c, LAP_TIME_PATTERN, 3).cast("bigint")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def key_text(cols: Iterable[Column | str]) -> Column:
    """Key values joined with '|', a null value written as ''."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("|", *parts)


def rescored_points(position: Column | str, top: int = 10) -> Column:
    """One scale for all seasons: ``top + 1 - position`` (10 for a win, 1 for tenth)."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(top + 1) - p).cast("int")
