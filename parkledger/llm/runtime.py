"""What the text operators share: Python workers with bounded memory, and tables that cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkledger.session import new_folder, ship_package_code

#: Texts differ in length a thousandfold, so batches for Python workers are bounded by bytes as well as rows.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def prepare_workers() -> None:
    """Ship this package's functions to the executors and bound what a worker gets at once."""
    ship_package_code()
    for setting, value in BATCH_SETTINGS.items():
        SparkSession.active().conf.set(setting, value)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write `df` to a new folder on the shared storage and read it back.

    Later jobs then start from the written files, whichever executors are
    lost meanwhile, and nothing upstream is computed twice.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
