"""From source lines to typed raw rows, and the rows that never make it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkledger.functions import cleaning as C
from parkledger.functions.naming import resource_year
from parkledger.schemas import RAW_COLUMNS, RAW_PARTITION, SOURCE_FIELDS


def _field(df: DataFrame, name: str) -> Column:
    """A source field, or NULL text when the file never had that column."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def typed_fields(df: DataFrame) -> list[Column]:
    """The ten cleaned, typed raw columns of a frame of source text fields."""
    def f(name: str) -> Column:
        return _field(df, name)

    return [
        C.missing_to_null(f("tag_number_masked")).alias("tag_number_masked"),
        C.parse_ticket_date(f("date_of_infraction")).alias("date_of_infraction"),
        C.parse_code(f("infraction_code")).alias("infraction_code"),
        C.clean_description(f("infraction_description")).alias("infraction_description"),
        C.parse_fine(f("set_fine_amount")).alias("set_fine_amount"),
        C.normalize_time(f("time_of_infraction")).alias("time_of_infraction"),
        C.clean_location(f("location1")).alias("location1"),
        C.clean_location(f("location2")).alias("location2"),
        C.missing_to_null(f("officer_tag_number")).alias("officer_tag_number"),
        C.missing_to_null(f("province")).alias("province"),
    ]


def typed_rows(df: DataFrame, keep: list[str] | None = None, loaded_at: Column | None = None) -> DataFrame:
    """Every source line typed and cleaned, undated ones included (date NULL).

    `keep` lists extra input columns carried in front (such as source_file).
    """
    keep = keep or []
    stamp = (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at")
    return df.select(*[F.col(k) for k in keep], *typed_fields(df), stamp)


def dated_rows(typed: DataFrame) -> DataFrame:
    """Typed rows whose date parsed, with the partition column `year`."""
    out = typed.filter(F.col("date_of_infraction").isNotNull())
    return out.withColumn(RAW_PARTITION, F.year("date_of_infraction"))


def clean_rows(df: DataFrame, keep: list[str] | None = None, loaded_at: Column | None = None) -> DataFrame:
    """Typed raw rows of every source line whose date parses; repeats stay.

    `keep` lists extra input columns carried in front (such as source_file);
    the partition column `year` is the year of date_of_infraction.
    """
    return dated_rows(typed_rows(df, keep, loaded_at))


def raw_rows(df: DataFrame) -> DataFrame:
    """Only the raw table's columns plus its partition column."""
    return df.select(*RAW_COLUMNS, RAW_PARTITION)


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Source lines that never reach staging, with the reason.

    'bad_date' when the date does not parse, else 'no_tag' when the tag is
    missing. Fields are returned exactly as the file held them.
    """
    date_ok = C.parse_ticket_date(F.col("date_of_infraction")).isNotNull()
    tag_ok = C.missing_to_null(F.col("tag_number_masked")).isNotNull()
    reason = F.when(~date_ok, "bad_date").when(~tag_ok, "no_tag")
    return (
        lines.select(reason.alias("reason"), "source_file", *SOURCE_FIELDS)
        .filter(F.col("reason").isNotNull())
    )


def stray_rows(lines: DataFrame) -> DataFrame:
    """Per file and row year, cleaned rows dated outside the file's resource year."""
    cleaned = clean_rows(lines, keep=["source_file", "resource_name"])
    with_years = cleaned.select(
        "source_file",
        F.col(RAW_PARTITION).alias("row_year"),
        resource_year(F.col("resource_name")).alias("resource_year"),
    )
    return (
        with_years.filter(F.col("row_year") != F.col("resource_year"))
        .groupBy("source_file", "row_year", "resource_year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def cleaning_losses(lines: DataFrame) -> DataFrame:
    """Per resource and field, how many values are missing and how many cleaning discards as unusable.

    All four fields are judged in one scan. Lines with the same findings, as most
    have none, are counted together before they are split by field, so only
    distinct discarded texts are shuffled, each with its count.
    """
    usable = {
        "date_of_infraction": C.parse_ticket_date("date_of_infraction").isNotNull(),
        "infraction_code": C.parse_code("infraction_code").isNotNull(),
        "set_fine_amount": C.parse_fine("set_fine_amount").isNotNull(),
        "time_of_infraction": C.is_number("time_of_infraction"),
    }
    judged = [
        F.struct(missing.alias("missing"), F.when(~missing & ~fine, F.col(name)).alias("unusable")).alias(name)
        for name, fine in usable.items()
        for missing in [C.missing_to_null(name).isNull()]
    ]
    alike = lines.select("resource_name", *judged).groupBy("resource_name", *usable).agg(F.count("*").alias("lines"))
    fields = [F.struct(F.lit(name).alias("field"), F.col(name)["missing"].alias("missing"), F.col(name)["unusable"].alias("unusable")) for name in usable]
    texts = (
        alike.select("resource_name", "lines", F.inline(F.array(*fields)))
        .groupBy("resource_name", "field", "unusable")
        .agg(F.sum("lines").alias("lines"), F.sum(F.when(F.col("missing"), F.col("lines")).otherwise(0)).alias("missing"))
    )
    given = F.col("unusable").isNotNull()
    return (
        texts.groupBy("resource_name", "field")
        .agg(
            F.sum("lines").alias("row_count"),
            F.sum("missing").alias("missing"),
            F.coalesce(F.sum(F.when(given, F.col("lines"))), F.lit(0)).alias("unusable"),
            F.min(F.when(given, F.struct(-F.col("lines"), "unusable")))["unusable"].alias("commonest_unusable"),
        )
    )


# ----- reference SQL (DuckDB) -------------------------------------------------------
# The same cleaning rules stated in DuckDB SQL over a `ticket_rows` view; tests
# compare the Spark jobs with it.
_SQL_WS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _sql_missing(c: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in ("",) + C.MISSING_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


def _sql_strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_number(c: str) -> str:
    n = f"TRY_CAST({_sql_strip(_sql_missing(c))} AS DOUBLE)"
    return f"CASE WHEN isfinite({n}) AND abs({n}) < 9e18 THEN trunc({n}) END"


_SQL_DATE = _sql_strip(_sql_missing("date_of_infraction"))

RAW_TICKETS_SQL = f"""
SELECT * FROM (
  SELECT
    source_file,
    resource_name,
    {_sql_missing('tag_number_masked')} AS tag_number_masked,
    CASE WHEN regexp_full_match({_SQL_DATE}, '[0-9]{{8}}')
         THEN CAST(try_strptime({_SQL_DATE}, '%Y%m%d') AS DATE) END AS date_of_infraction,
    TRY_CAST({_sql_number('infraction_code')} AS INTEGER) AS infraction_code,
    {_sql_strip(f"coalesce({_sql_missing('infraction_description')}, 'nan')")} AS infraction_description,
    TRY_CAST({_sql_strip(_sql_missing('set_fine_amount'))} AS DECIMAL(10,2)) AS set_fine_amount,
    printf('%04d', CAST(coalesce({_sql_number('time_of_infraction')}, 0) AS BIGINT)) AS time_of_infraction,
    upper({_sql_strip(f"coalesce({_sql_missing('location1')}, 'nan')")}) AS location1,
    upper({_sql_strip(f"coalesce({_sql_missing('location2')}, 'nan')")}) AS location2,
    {_sql_missing('officer_tag_number')} AS officer_tag_number,
    {_sql_missing('province')} AS province
  FROM ticket_rows
) WHERE date_of_infraction IS NOT NULL
"""


def _sql_losses(field: str, usable: str) -> str:
    """Losses of one field; `usable` is an expression that is NULL for values that give nothing."""
    lost = f"{_sql_missing(field)} IS NOT NULL AND {usable} IS NULL"
    return f"""
SELECT resource_name, '{field}' AS field, count(*) AS row_count,
  count(*) FILTER (WHERE {_sql_missing(field)} IS NULL) AS missing,
  count(*) FILTER (WHERE {lost}) AS unusable,
  (SELECT t.{field} FROM ticket_rows t WHERE t.resource_name = r.resource_name AND {lost.replace(field, f"t.{field}")}
   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest_unusable
FROM ticket_rows r GROUP BY resource_name"""


CLEANING_LOSSES_SQL = " UNION ALL ".join(
    [
        _sql_losses("date_of_infraction", f"CASE WHEN regexp_full_match({_SQL_DATE}, '[0-9]{{8}}') THEN try_strptime({_SQL_DATE}, '%Y%m%d') END"),
        _sql_losses("infraction_code", f"TRY_CAST({_sql_number('infraction_code')} AS INTEGER)"),
        _sql_losses("set_fine_amount", f"TRY_CAST({_sql_strip(_sql_missing('set_fine_amount'))} AS DECIMAL(10,2))"),
        _sql_losses("time_of_infraction", _sql_number("time_of_infraction")),
    ]
)
