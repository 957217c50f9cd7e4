"""Years and file kinds read from portal resource names and landing paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# First standalone 20xx in a resource name; '_' counts as a word character,
# so 'tickets_2021' has no year while 'parking-tickets-2021' has 2021.
YEAR_IN_NAME = r"\b(20\d{2})\b"


def resource_year(name: Column) -> Column:
    """The resource's year as an int, NULL when the name has none."""
    found = F.regexp_extract(name, YEAR_IN_NAME, 1)
    return F.when(found != "", found.cast("int"))


def resource_year_py(name: str | None) -> int | None:
    """Same rule for plain strings, used inside per-file tasks."""
    if name is None:
        return None
    m = re.search(YEAR_IN_NAME, name, flags=re.ASCII)
    return int(m.group(1)) if m else None


def is_tabular_member_py(name: str) -> bool:
    """Archive members read by ingest: .csv, .txt or '.' plus digits, outside __MACOSX."""
    parts = name.replace("\\", "/").split("/")
    if "__MACOSX" in parts:
        return False
    lower = name.lower()
    if lower.endswith(".csv") or lower.endswith(".txt"):
        return True
    return re.search(r"\.[0-9]+\Z", name) is not None
