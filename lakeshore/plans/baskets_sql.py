"""Reference SQL (DuckDB dialect) stating what the market-basket job returns."""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE Quantity > 0),
n AS (SELECT StockCode, count(*) AS n FROM b GROUP BY StockCode),
p AS (SELECT x.StockCode AS item_a, y.StockCode AS item_b, count(*) AS baskets
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode GROUP BY ALL)
SELECT item_a, item_b, baskets, baskets / a.n AS confidence_ab, baskets / c.n AS confidence_ba,
       baskets * (SELECT count(DISTINCT InvoiceNo) FROM b) / (a.n * c.n) AS lift
FROM p JOIN n a ON a.StockCode = item_a JOIN n c ON c.StockCode = item_b
"""
