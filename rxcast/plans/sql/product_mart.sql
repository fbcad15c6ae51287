SELECT *,
       CAST(rank() OVER (PARTITION BY sale_year, sale_month ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
       lag(total_revenue) OVER (PARTITION BY product, subject_area ORDER BY sale_year, sale_month, category)
         AS prev_revenue
FROM (
  SELECT sale_year, sale_month, category, product, subject_area,
         CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue,
         CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS record_count,
         CAST(sign(sum(CAST(round(avg_unit_price * 100) AS HUGEINT)))
              * ((2 * abs(sum(CAST(round(avg_unit_price * 100) AS HUGEINT))) + count(*)) // (2 * count(*)))
              AS DOUBLE) / 100 AS avg_unit_price
  FROM silver
  GROUP BY sale_year, sale_month, category, product, subject_area
) agg
