"""Surrogate keys: MD5 hex of key fields joined by '-'.

Each field is cast to text and a NULL field is written as a fixed token, so
equal keys always give equal ids and a NULL never vanishes from the joined
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key field.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)


def ticket_id() -> Column:
    """Id of a ticket: tag, date, time, code (NULL written as 0), address."""
    return surrogate_key(
        F.col("tag_number_masked"),
        F.col("infraction_date"),
        F.col("time_of_infraction"),
        F.coalesce(F.col("infraction_code"), F.lit(0)),
        F.col("location2"),
    )


def infraction_code_id() -> Column:
    return surrogate_key(F.col("infraction_code"))


def location_key() -> Column:
    return surrogate_key(F.col("location1"), F.coalesce(F.col("location2"), F.lit("")))
