-- uses: silver
SELECT sale_year, sale_month, category, product, CAST(round(rev, 2) AS DOUBLE) AS product_revenue,
       CAST(round(cat, 2) AS DOUBLE) AS category_revenue,
       CASE WHEN cat <> 0 THEN
         CAST(sign(rc * sign(cc)) * ((2 * abs(rc * 10000) + abs(cc)) // (2 * abs(cc))) AS DOUBLE) / 10000 END AS share
FROM (
  SELECT *, sum(rev) OVER (PARTITION BY sale_year, sale_month, category) AS cat,
         CAST(rev * 10000 AS HUGEINT) AS rc, CAST(sum(rev) OVER (PARTITION BY sale_year, sale_month, category) * 10000 AS HUGEINT) AS cc
  FROM (SELECT sale_year, sale_month, category, product, sum(CAST(revenue AS DECIMAL(18,4))) AS rev
        FROM silver GROUP BY sale_year, sale_month, category, product) a
) t
