-- uses: silver
SELECT product, category, row_count, revenue, row_count / sum(row_count) OVER (PARTITION BY product) AS share
FROM (
  SELECT product, category, count(*) AS row_count,
         CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue,
         count(*) OVER (PARTITION BY product) AS n_categories
  FROM silver GROUP BY product, category
) t
WHERE n_categories >= 2
