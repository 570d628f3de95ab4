"""Column expressions shared by the operators.

All but ``nfc`` are built-in Spark expressions evaluated inside the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A decimal number as the feeds write it: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: Leading or trailing white space.
SURROUNDING_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, SURROUNDING_SPACE, "")


def is_decimal_text(text: Column) -> Column:
    """True when the stripped text is a decimal number; null for null text."""
    return strip_space(text).rlike(DECIMAL_TEXT)


def parse_decimal_text(text: Column) -> Column:
    """Stripped decimal text as a double; null, empty or non-numeric text gives null."""
    stripped = strip_space(text)
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.cast("double"))


def parse_instant(text: Column) -> Column:
    """The instant an ISO-8601 text denotes, honouring a ``Z`` or numeric offset."""
    return text.cast("timestamp")


def month_name(instant: Column, session_time_zone: str) -> Column:
    """Full English month name of an instant in UTC, whatever the session time zone."""
    utc_wall_clock = F.to_utc_timestamp(instant, session_time_zone) if session_time_zone != "UTC" else instant
    return F.date_format(utc_wall_clock, "MMMM")


def stat_label(column_name: Column) -> Column:
    """Display label of a stat column: drop ``stats_`` and capitalise each word.

    ``stats_total_points`` becomes ``Total_Points``. Underscores are kept, so the
    words are capitalised one by one rather than with ``initcap``.
    """
    words = F.split(F.regexp_replace(column_name, r"^stats_", ""), "_")
    capitalised = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 20)))
    return F.array_join(capitalised, "_")


def stat_label_text(column_name: str) -> str:
    """``stat_label`` for a Python string, used for column headers."""
    base = column_name[len("stats_"):] if column_name.startswith("stats_") else column_name
    return "_".join(w[:1].upper() + w[1:] for w in base.split("_"))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each text, in Arrow batches (Spark has no built-in for it)."""
    return text.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def normalise_name(name: Column) -> Column:
    """Unicode NFC form, surrounding white space removed, lower case; null stays null."""
    return F.lower(strip_space(nfc(name)))


def team_label(team_id: Column, manager: Column) -> Column:
    """The manager's name, or the team id as text when the name is unknown."""
    return F.coalesce(manager, team_id.cast("string"))
