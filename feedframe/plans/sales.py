"""Sales, products and customers, joined from the files delivered to the landing area.

A product or customer is listed in many files, and each may say something else; the
latest one counts.  Files are parsed from the delivery log, which knows when each came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.operators.landing import delivered_records, in_glob
from feedframe.plans.landing import DATASETS, SALES_TYPES
from feedframe.sources.csv import parse_typed, typed_columns
from feedframe.tables import read_table

#: Of two records with the same id, the later one by this order counts.
LATEST = ("modified_at", "file_id", "line_no")


def _deliveries(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_files")
    return files.where(F.col("path").startswith(f"/landing/{dataset}/") & in_glob(F.col("path")))


def _current(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each path, chosen by its id before any text is moved."""
    latest = deliveries.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("m"))
    return deliveries.join(latest.select(F.col("m.file_id").alias("file_id")), "file_id", "left_semi")


def _records(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    return delivered_records(_current(_deliveries(spark, tables_dir, dataset)), DATASETS[dataset])


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each product had the same price, over all deliveries of its files.

    Records without a product or a price that is a number don't count.  A delivery that
    repeats the price goes on with the period; one without the product changes nothing.
    """
    records = delivered_records(_deliveries(spark, tables_dir, "products"), DATASETS["products"])
    prices = records.select("product_id", *LATEST, parse_typed("unit_price", "double")[0].alias("unit_price")).where(
        "product_id IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)"
    )
    listed = prices.groupBy("product_id", "modified_at").agg(
        F.max_by("unit_price", F.struct("file_id", "line_no")).alias("unit_price")
    )
    product = Window.partitionBy("product_id").orderBy("modified_at")
    changes = listed.withColumn("before", F.lag("unit_price").over(product)).where(
        ~F.col("unit_price").eqNullSafe(F.col("before"))
    )
    until = F.lead("modified_at").over(product)
    return changes.select(
        "product_id", F.col("modified_at").alias("valid_from"), until.alias("valid_to"), "unit_price", until.isNull().alias("is_current")
    )


def _latest_by(records: DataFrame, key: str, *columns: str) -> DataFrame:
    """The latest record of each ``key``, as a struct ``found``."""
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*columns), F.struct(*LATEST)).alias("found"))
    )


def sales_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales with the category of their product and the name and city of their customer.

    Every sales record gives one row, whether or not its product and customer are known.
    """
    sales = typed_columns(_records(spark, tables_dir, "sales"), SALES_TYPES, keep=("path", "line_no"))
    products = _latest_by(_records(spark, tables_dir, "products"), "product_id", "category")
    customers = _latest_by(_records(spark, tables_dir, "customers"), "customer_id", "customer_name", "city")
    return (
        sales.join(products.withColumnRenamed("found", "product"), "product_id", "left")
        .join(customers.withColumnRenamed("found", "customer"), "customer_id", "left")
        .select(
            "path", "line_no", "order_id", "order_date", "product_id", "customer_id",
            (F.col("quantity") * F.col("unit_price")).alias("amount"),
            F.col("product").isNotNull().alias("has_product"), "product.category",
            F.col("customer").isNotNull().alias("has_customer"), "customer.customer_name", "customer.city",
        )
    )


def _revenue() -> Column:
    return F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")


def category_revenue_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, customers and revenue per month and product category; unknown ones form groups too."""
    month = F.trunc("order_date", "month").alias("month")
    return sales_enriched(spark, tables_dir).groupBy(month, "category").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_distinct("customer_id").alias("n_customers"), _revenue()
    )
