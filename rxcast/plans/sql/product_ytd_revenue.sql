-- uses: silver
SELECT product, sale_year, sale_month, CAST(round(rev, 2) AS DOUBLE) AS month_revenue,
       CAST(round(sum(rev) OVER (PARTITION BY product, sale_year ORDER BY sale_month), 2) AS DOUBLE) AS ytd_revenue
FROM (SELECT product, sale_year, sale_month, sum(CAST(revenue AS DECIMAL(18,4))) AS rev
      FROM silver GROUP BY product, sale_year, sale_month) t
