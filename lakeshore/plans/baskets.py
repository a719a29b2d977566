"""Market baskets: which products are bought on the same invoice, and how far beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_work_dir
from lakeshore.sources.files import read_table_file


def item_pairs(baskets: DataFrame, per_part: int = 500) -> DataFrame:
    """Every pair of different items of each basket, the smaller text first: ``item_a``, ``item_b``.

    ``baskets`` has distinct rows of ``basket`` and ``item``. A basket is cut into parts of about ``per_part``
    items, and each pair of parts is joined on its own, so a huge basket is spread over many tasks.
    """
    sizes = baskets.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / per_part).cast("int").alias("parts"))
    dealt = baskets.join(sizes, "basket").withColumn("part", F.pmod(F.xxhash64("item"), "parts").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("basket", F.col("part").alias("part_a"), others.alias("part_b"), F.col("item").alias("item_a"))
    right = dealt.select("basket", others.alias("part_a"), F.col("part").alias("part_b"), F.col("item").alias("item_b"))
    return left.join(right, ["basket", "part_a", "part_b"]).filter("item_a < item_b").select("item_a", "item_b")


def bought_together(lines: DataFrame, per_part: int = 500) -> DataFrame:
    """Baskets, confidence both ways and lift of each pair of products that share an invoice.

    Lines without a positive quantity are cancellations and do not count; repeated products count once.
    """
    spark = lines.sparkSession
    path = new_work_dir(spark, "baskets")
    lines.filter("Quantity > 0").select(F.col("InvoiceNo").alias("basket"), F.col("StockCode").alias("item")
                                        ).distinct().write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.select("basket").distinct().count()
    held = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = item_pairs(baskets, per_part).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    both = F.col("baskets")
    return pairs.select("item_a", "item_b", "baskets", (both / F.col("n_a")).alias("confidence_ab"),
                        (both / F.col("n_b")).alias("confidence_ba"),
                        (both * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought on the same invoice of the shop."""
    return bought_together(read_table_file(spark, data_dir, "invoice_lines"))
