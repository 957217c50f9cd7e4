"""Column lists and types of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten ticket fields a source file may carry, in their canonical order.
SOURCE_FIELDS = [
    "tag_number_masked",
    "date_of_infraction",
    "infraction_code",
    "infraction_description",
    "set_fine_amount",
    "time_of_infraction",
    "location1",
    "location2",
    "officer_tag_number",
    "province",
]

FINE_TYPE = T.DecimalType(10, 2)
MONEY_SUM_TYPE = T.DecimalType(20, 2)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("tag_number_masked", T.StringType()),
        T.StructField("date_of_infraction", T.DateType()),
        T.StructField("infraction_code", T.IntegerType()),
        T.StructField("infraction_description", T.StringType()),
        T.StructField("set_fine_amount", FINE_TYPE),
        T.StructField("time_of_infraction", T.StringType()),
        T.StructField("location1", T.StringType()),
        T.StructField("location2", T.StringType()),
        T.StructField("officer_tag_number", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
# Partition column of the raw table: the year of date_of_infraction.
RAW_PARTITION = "year"

STAGED_COLUMNS = [
    "tag_number_masked",
    "infraction_date",
    "infraction_code",
    "infraction_description",
    "set_fine_amount",
    "time_of_infraction",
    "location1",
    "location2",
    "officer_tag_number",
    "province",
]

ENRICHED_COLUMNS = STAGED_COLUMNS + [
    "infraction_year",
    "infraction_month",
    "infraction_day",
    "day_of_week_num",
    "day_of_week_name",
    "iso_week",
    "infraction_quarter",
    "infraction_hour",
    "time_of_day_bucket",
    "is_weekend",
]

FACT_COLUMNS = ["ticket_id"] + ENRICHED_COLUMNS
FACT_PARTITION = "infraction_year"

# A ticket is one (tag, date, time, code, address); NULLs compare equal.
TICKET_KEY = [
    "tag_number_masked",
    "infraction_date",
    "time_of_infraction",
    "infraction_code",
    "location2",
]
# Among rows of one ticket the survivor is the first in this order,
# each column ascending with NULLs last.
SURVIVOR_ORDER = [
    "infraction_description",
    "set_fine_amount",
    "location1",
    "officer_tag_number",
    "province",
]

SOURCE_ROW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("resource_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SOURCE_FIELDS]
)

MONTHLY_COLUMNS = [
    "year",
    "month",
    "year_month",
    "ticket_count",
    "total_fines_cad",
    "avg_fine_cad",
    "unique_infraction_codes",
    "unique_streets",
    "weekend_ticket_count",
    "morning_ticket_count",
    "afternoon_ticket_count",
    "evening_ticket_count",
    "night_ticket_count",
    "top_infraction_code",
]

BUCKETS = ["Morning", "Afternoon", "Evening", "Night"]
