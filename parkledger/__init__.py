"""parkledger: parking-ticket analytics on Spark.

Raw yearly ticket files become a typed raw table, a staged and enriched view,
a deduplicated fact table partitioned by year, two dimensions, a monthly
rollup and the dashboard reports, each expressed as DataFrame functions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
