-- uses: silver
SELECT *, CAST(rank() OVER (PARTITION BY sale_year, sale_month ORDER BY total_revenue DESC) AS INTEGER) AS rep_rank
FROM (
  SELECT sale_year, sale_month, rep_id,
         CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue,
         CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS record_count,
         count(DISTINCT account_id) AS account_count
  FROM silver GROUP BY sale_year, sale_month, rep_id
) t
