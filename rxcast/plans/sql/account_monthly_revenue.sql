-- uses: silver
SELECT sale_year, sale_month, account_id,
       CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS record_count,
       count(DISTINCT product) AS product_count
FROM silver GROUP BY sale_year, sale_month, account_id
