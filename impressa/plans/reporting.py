"""Reports over the stored table, and saved SQL reports run by name."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from impressa.operators import reports
from impressa.plans import inputs

# Saved report texts shipped with the package and the labels their result
# columns get, by position.
SAVED_REPORTS: dict[str, list[str]] = {
    "hourly_revenue": ["date", "hour", "total_backfill_revenue"],
}


def saved_report_text(name: str) -> str:
    return resources.files("impressa.plans").joinpath(f"saved_reports/{name}.sql").read_text()


def run_saved_sql(spark: SparkSession, sql_text: str, labels: list[str],
                  views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run a SQL text over the given views; relabel its result columns by position."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text, args=args).toDF(*labels)


def run_sql_report(spark: SparkSession, data_dir: str, name: str = "hourly_revenue"
                   ) -> DataFrame:
    """Run one saved report over the stored table, registered as view `ad_data`."""
    return run_saved_sql(spark, saved_report_text(name), SAVED_REPORTS[name],
                         {"ad_data": inputs.stored(spark, data_dir)})


def records_per_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.records_per_day_hour(inputs.stored(spark, data_dir))


def revenue_per_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_per_day_hour(inputs.stored(spark, data_dir))


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_summary(inputs.stored(spark, data_dir))


def advertiser_device_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.advertiser_device_categories(inputs.stored(spark, data_dir))


def records_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.records_per_day(inputs.stored(spark, data_dir))


def revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_per_day(inputs.stored(spark, data_dir))


def buyer_revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_revenue_per_day(inputs.stored(spark, data_dir))


def advertiser_device_category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.advertiser_device_category_lists(inputs.stored(spark, data_dir))


def top_buyers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_buyers_by_revenue(inputs.stored(spark, data_dir))


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_uniqueness_check(inputs.stored(spark, data_dir))


def approx_distinct_impressions_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_impressions_per_buyer(inputs.stored(spark, data_dir))


def approx_revenue_quantiles_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_revenue_quantiles_per_buyer(inputs.stored(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored table, 46 columns, values unchanged."""
    return inputs.stored(spark, data_dir)


# Reference SQL (DuckDB) for the reports above, over the view `ad_data`.

RECORDS_PER_DAY_HOUR_SQL = """
SELECT CAST(time AS DATE) AS day, CAST(hour(time) AS INTEGER) AS hour, count(*) AS record_count
FROM ad_data GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

REVENUE_PER_DAY_HOUR_SQL = """
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour,
       sum(estimatedbackfillrevenue) AS total_backfill_revenue
FROM ad_data GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

BUYER_SUMMARY_SQL = """
SELECT buyer, count(*) AS record_count, sum(estimatedbackfillrevenue) AS total_revenue
FROM ad_data GROUP BY buyer"""

ADVERTISER_DEVICE_CATEGORIES_SQL = """
SELECT DISTINCT advertiser, devicecategory AS device_category FROM ad_data"""

RECORDS_PER_DAY_SQL = """
SELECT CAST(time AS DATE) AS day, count(*) AS record_count FROM ad_data GROUP BY 1"""

REVENUE_PER_DAY_SQL = """
SELECT CAST(time AS DATE) AS day, sum(estimatedbackfillrevenue) AS total_backfill_revenue
FROM ad_data GROUP BY 1"""

BUYER_REVENUE_PER_DAY_SQL = """
SELECT CAST(time AS DATE) AS day, buyer, count(*) AS record_count,
       sum(estimatedbackfillrevenue) AS total_revenue
FROM ad_data GROUP BY 1, 2"""

ADVERTISER_DEVICE_CATEGORY_LISTS_SQL = """
SELECT advertiser, list_sort(list_distinct(list(devicecategory))) AS device_categories
FROM ad_data GROUP BY advertiser"""

TOP_BUYERS_BY_REVENUE_SQL = """
WITH totals AS (
  SELECT buyer, sum(estimatedbackfillrevenue) AS total_revenue FROM ad_data
  WHERE buyer IS NOT NULL AND estimatedbackfillrevenue IS NOT NULL GROUP BY buyer),
ranked AS (
  SELECT buyer, total_revenue,
         CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS rank FROM totals)
SELECT * FROM ranked WHERE rank <= 10"""

KEY_UNIQUENESS_CHECK_SQL = """
SELECT orderid, lineitemid, keypart, count(*) AS rows FROM ad_data
GROUP BY orderid, lineitemid, keypart
HAVING count(*) >= 2 OR orderid IS NULL OR lineitemid IS NULL OR keypart IS NULL"""

SCAN_TABLE_SQL = "SELECT * FROM ad_data"
