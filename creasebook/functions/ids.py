"""Match ids and calendar helpers shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_id(path: Column) -> Column:
    """The match id of a stage path: every ``.json`` removed, case-sensitively.

    Sub-folders, spaces and ``+`` stay as written; the id is always text.
    """
    return F.replace(path, F.lit(".json"), F.lit(""))


def iso_year(text: Column) -> Column:
    """Year of a ``yyyy-MM-dd`` text date; NULL when missing or not such a date."""
    return F.year(iso_date(text))


def iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL when missing or not such a date."""
    return F.try_to_date(text, "yyyy-MM-dd")
