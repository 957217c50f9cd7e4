"""Tables split by year, where a job changes some years and leaves the others unread and unwritten.

Rows lie in folders named `<partition>=<year>` that are never changed once
written. A small file beside them lists the changes made to the table, in order:
which years a change replaced, from which date on, and which folders it added. The
newest such file is the table. It appears in one rename, so a reader sees the table before or
after a change, wherever the job stops.

A plain partitioned Parquet folder is such a table without changes. A table can
also start from the folders of another one, which copies nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkledger.plans.storage import file_names, path_exists, read_marker, write_marker

CHANGES = "_changes"


class Change(NamedTuple):
    """What one step did: its name (unique in the table), the years it replaced, the folder it added to each year, its rows.

    With `since`, a date, only rows dated on or after it were replaced, and only such rows added.
    """

    name: str
    replaced: list[int]
    folders: dict[int, str]
    rows: int
    since: str | None = None


class Part(NamedTuple):
    """A folder of a year's rows. All are dated on or after `since`; those dated on or after `until` have been replaced."""

    folder: str
    since: str | None = None
    until: str | None = None

    def before(self, year: int, date: str | None) -> Part | None:
        """What stays once the rows of `year` dated on or after `date` (None: all rows) are replaced."""
        if date is None or int(date[:4]) < year or (self.since and date <= self.since):
            return None
        return self._replace(until=min(date, self.until or date))


def _version_path(path: str, number: int) -> str:
    return f"{path}/{CHANGES}/{number:08d}"


def _newest(spark: SparkSession, path: str) -> int:
    return max((int(n) for n in file_names(spark, f"{path}/{CHANGES}") if n.isdigit()), default=0)


def year_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The year folders of a partitioned Parquet folder."""
    named = (name.partition("=") for name in file_names(spark, path))
    return {int(year): f"{path}/{column}={year}" for column, equals, year in named if equals and year.isdigit()}


def _content(spark: SparkSession, path: str) -> tuple[dict[int, list[Part]], list[Change]]:
    """Folders that the table started with, by year, and its changes."""
    number = _newest(spark, path)
    if not number:
        return {year: [Part(folder)] for year, folder in year_folders(spark, path).items()}, []
    found = json.loads(read_marker(spark, _version_path(path, number)))
    start = {int(y): [Part(part) if isinstance(part, str) else Part(*part) for part in parts] for y, parts in found["start"].items()}
    return start, [Change(name, replaced, {int(y): f for y, f in folders.items()}, *rest) for name, replaced, folders, *rest in found["changes"]]


def _write(spark: SparkSession, path: str, start: dict[int, list[Part]], changes: list[Change]) -> None:
    target = _version_path(path, _newest(spark, path) + 1)
    write_marker(spark, target, json.dumps({"start": start, "changes": changes}))


def _parts(spark: SparkSession, path: str) -> dict[int, list[Part]]:
    """The folders that hold each year's rows now, and which of their rows count."""
    years, changes = _content(spark, path)
    for change in changes:
        for year in change.replaced:
            years[year] = [left for part in years.get(year, []) if (left := part.before(year, change.since))]
        for year, folder in change.folders.items():
            years[year] = [*years.get(year, []), Part(folder, change.since)]
    return {year: parts for year, parts in years.items() if parts}


def current_folders(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """The folders that hold each year's rows now."""
    return {year: [part.folder for part in parts] for year, parts in _parts(spark, path).items()}


def changes(spark: SparkSession, path: str) -> dict[str, Change]:
    """The table's changes by name, oldest first."""
    return {change.name: change for change in _content(spark, path)[1]}


def read_years(spark: SparkSession, path: str, schema: T.StructType, dated: str | None = None) -> DataFrame:
    """The table's rows. Filters on the partition column skip whole folders.

    `dated` names the column with the row's date, for tables whose years are replaced from a date on.
    """
    if not _newest(spark, path):
        return spark.read.schema(schema).parquet(path)
    by_parent: dict[tuple[str, str | None], list[str]] = {}
    for year in _parts(spark, path).values():
        for part in year:
            by_parent.setdefault((part.folder.rpartition("/")[0], part.until), []).append(part.folder)
    rows = spark.createDataFrame([], schema)
    parts = []
    for (parent, until), folders in by_parent.items():
        found = spark.read.schema(schema).option("basePath", parent).parquet(*folders)
        parts.append(found.filter(F.col(dated) < F.lit(dt.date.fromisoformat(until))) if until else found)
    for part in parts[1:]:
        parts[0] = parts[0].unionByName(part)
    return parts[0] if parts else rows


def change_years(
    spark: SparkSession, path: str, written: str, rows: int, replaced: list[int] | None = None, since: dt.date | None = None
) -> None:
    """Add the year folders written below `written` to the table, after taking out the rows of the `replaced` years.

    With `since`, rows of those years dated before it stay where they are; no
    row below `written` may be dated before it either.

    `written` names the change. A change that the table has already is not made
    again, so a job that starts anew can repeat its steps.
    """
    start, made = _content(spark, path)
    if any(change.name == written for change in made):
        return
    _write(spark, path, start, [*made, Change(written, replaced or [], year_folders(spark, written), rows, since and since.isoformat())])


def undo_change(spark: SparkSession, path: str, written: str) -> None:
    """Take one change back, as if it had never been made; later changes stay."""
    start, made = _content(spark, path)
    _write(spark, path, start, [change for change in made if change.name != written])


def start_from(spark: SparkSession, source: str, target: str) -> None:
    """Make `target` a table with the rows that `source` has now; changes to either leave the other alone."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    _write(spark, target, _parts(spark, source), [])
