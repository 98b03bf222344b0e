"""Products to recommend to each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.recommendations import product_purchases, recommended_products
from cohortkit.sources.tables import read_invoice_lines, table_path


def product_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """The ten products that each customer has not bought yet and that best fit their purchases."""
    return recommended_products(product_purchases(read_invoice_lines(spark, table_path(tables, "invoice_lines"))))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, stock_code FROM invoice_lines
  WHERE quantity > 0 AND customer_id IS NOT NULL AND regexp_matches(stock_code, '^[0-9]{5}')),
buyers AS (SELECT stock_code, count(*) AS n FROM bought GROUP BY stock_code),
common AS (
  SELECT a.stock_code AS product, b.stock_code AS other, count(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code GROUP BY ALL),
similar_products AS (
  SELECT product, other, common.n / sqrt(p.n * o.n) AS similarity
  FROM common JOIN buyers p ON p.stock_code = product JOIN buyers o ON o.stock_code = other),
scores AS (
  SELECT customer_id, other AS stock_code, sum(similarity) AS score
  FROM bought JOIN similar_products ON product = bought.stock_code GROUP BY ALL),
fresh AS (SELECT * FROM scores ANTI JOIN bought USING (customer_id, stock_code)),
steps AS (
  SELECT *, lag(score) OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) - score < 1e-9 AS tied FROM fresh),
levels AS (
  SELECT *, count(*) FILTER (tied IS NOT TRUE) OVER (
    PARTITION BY customer_id ORDER BY score DESC, stock_code ROWS UNBOUNDED PRECEDING) AS level
  FROM steps)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY level, stock_code) AS rank, stock_code, score
FROM levels QUALIFY rank <= 10
"""
