"""Report extracts as single ordered CSV files, and reading them back typed."""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_single_csv(df: DataFrame, order: list[str | Column], folder: str, name: str, scratch: str) -> int:
    """Write the extract's columns of `df` in the given order as `<folder>/<name>.csv` with a header; return its rows.

    Spark writes the one-partition result into a fresh scratch folder; the
    part file is then copied over the target name, replacing an earlier file.
    Fields holding commas, quotes or line breaks are quoted, with inner
    quotes doubled. Extracts are report-sized, so one partition is right.
    """
    spark = df.sparkSession
    tmp = f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"
    written = Observation(f"extract_{name}")
    columns = [part.split()[0] for part in re.split(r",\s+", EXTRACT_SCHEMAS[name])]
    (
        df.observe(written, F.count(F.lit(1)).alias("rows"))
        .coalesce(1)
        .sortWithinPartitions(*order)
        .select(*columns)
        .write.mode("overwrite")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", '""')
        .csv(tmp)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.csv")
    target_fs = target.getFileSystem(conf)
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], target_fs, target, False, True, conf)
    return int(written.get["rows"])


# Column types of each extract, as written.
EXTRACT_SCHEMAS = {
    "kpi_summary": "total_tickets bigint, total_revenue_cad decimal(20,2), avg_fine_cad decimal(10,2), "
    "unique_violation_types bigint",
    "annual_trend": "year int, tickets bigint, revenue_cad decimal(20,2)",
    "monthly_trend": "year int, month int, year_month string, ticket_count bigint, total_fines_cad decimal(20,2), "
    "avg_fine_cad double, morning_ticket_count bigint, afternoon_ticket_count bigint, "
    "evening_ticket_count bigint, night_ticket_count bigint, weekend_ticket_count bigint",
    "monthly_seasonality": "month int, avg_monthly_tickets double, total_tickets bigint",
    "time_of_day_split": "bucket string, tickets bigint",
    "violations": "infraction_description string, standard_fine_amount decimal(10,2), total_tickets bigint, "
    "first_seen_date date, last_seen_date date",
    "fine_distribution": "set_fine_amount decimal(10,2), ticket_count bigint",
    "hour_day_heatmap": "day_of_week_num int, day_of_week_name string, infraction_hour int, tickets bigint",
    "day_of_week": "day_of_week_num int, day_of_week_name string, tickets bigint, avg_fine double",
    "top_streets": "street_address string, ticket_count bigint",
}


#: What the reader takes an empty field for, so that it differs from quoted empty text.
ABSENT = "\x1eabsent\x1e"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (
        spark.read.schema(EXTRACT_SCHEMAS[name])
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", ABSENT)
        .csv(f"{folder}/{name}.csv")
    )


def dashboard_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract with the dashboard's short field names and types."""
    df = read_extract(spark, folder, name)
    c = F.col
    views = {
        "kpi_summary": [
            c("total_tickets").alias("total_tickets"),
            c("total_revenue_cad").cast("double").alias("total_revenue"),
            c("avg_fine_cad").cast("double").alias("avg_fine"),
            c("unique_violation_types").alias("violation_types"),
        ],
        "annual_trend": [c("year"), c("tickets")],
        "monthly_trend": [
            c("year"),
            c("month"),
            c("ticket_count").alias("tickets"),
            c("total_fines_cad").cast("double").alias("revenue"),
            c("morning_ticket_count").alias("morning"),
            c("afternoon_ticket_count").alias("afternoon"),
            c("evening_ticket_count").alias("evening"),
            c("night_ticket_count").alias("night"),
        ],
        "violations": [
            c("infraction_description").alias("desc"),
            c("standard_fine_amount").cast("double").alias("fine"),
            c("total_tickets").alias("tickets"),
            F.substring(c("first_seen_date").cast("string"), 1, 4).alias("first"),
            F.substring(c("last_seen_date").cast("string"), 1, 4).alias("last"),
        ],
        "fine_distribution": [c("set_fine_amount").cast("double").alias("fine"), c("ticket_count").alias("tickets")],
        "day_of_week": [
            F.substring(c("day_of_week_name"), 1, 3).alias("day"),
            c("tickets"),
            c("avg_fine"),
        ],
        "hour_day_heatmap": [
            c("day_of_week_num").alias("day"),
            c("infraction_hour").alias("hour"),
            c("tickets"),
        ],
        "monthly_seasonality": [c("month"), c("avg_monthly_tickets").alias("avg")],
        "time_of_day_split": [c("bucket"), c("tickets")],
    }
    return df.select(*views[name])


# The dashboard reads back nine extracts under these names; top streets is not read.
DASHBOARD_NAMES = {
    "kpi_summary": "kpi",
    "annual_trend": "annual",
    "monthly_trend": "monthly_trend",
    "violations": "violations",
    "fine_distribution": "fine_dist",
    "day_of_week": "dow",
    "hour_day_heatmap": "heatmap",
    "monthly_seasonality": "seasonality",
    "time_of_day_split": "time_of_day",
}

#: Short fields that hold text; all others hold numbers.
TEXT_FIELDS = {("violations", "desc"), ("violations", "first"), ("violations", "last"), ("dow", "day"), ("time_of_day", "bucket")}


def extract_values(spark: SparkSession, folder: str) -> DataFrame:
    """The values of the nine dashboard extracts: dataset, line (from 1), field, and text_value or number_value.

    An extract is one small file, which a single task reads in order, so the
    place of a row is the number of its line.
    """
    parts = []
    for name, short in DASHBOARD_NAMES.items():
        view = dashboard_view(spark, folder, name)
        text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
        values = [
            F.struct(
                F.lit(field).alias("field"),
                (F.col(field) if (short, field) in TEXT_FIELDS else text).alias("text_value"),
                (number if (short, field) in TEXT_FIELDS else F.col(field).cast("double")).alias("number_value"),
            )
            for field in view.columns
        ]
        lines = view.select(F.lit(short).alias("dataset"), (F.monotonically_increasing_id() + 1).alias("line"), F.array(*values).alias("values"))
        parts.append(lines.select("dataset", "line", F.inline("values")))
    return reduce(DataFrame.unionByName, parts)
