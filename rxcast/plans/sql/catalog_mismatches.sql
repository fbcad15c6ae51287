-- uses: silver
SELECT p.product, p.category,
       CASE WHEN c.product IS NULL THEN 'unknown_product' ELSE 'wrong_category' END AS issue,
       p.row_count, p.revenue
FROM (SELECT product, category, count(*) AS row_count,
             CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue
      FROM silver GROUP BY product, category) p
LEFT JOIN product_catalog c ON p.product = c.product
WHERE c.product IS NULL OR c.category <> p.category
