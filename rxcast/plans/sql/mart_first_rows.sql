-- uses: silver, product_mart
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sale_year, sale_month, product, category, subject_area) AS INTEGER) AS position,
         sale_year, sale_month, category, product, subject_area, total_revenue, total_units, record_count,
         avg_unit_price, revenue_rank, prev_revenue,
         CASE WHEN prev_revenue <> 0 THEN
           CAST(sign((CAST(round(total_revenue * 100) AS HUGEINT) - CAST(round(prev_revenue * 100) AS HUGEINT)) * sign(prev_revenue))
                * ((2 * abs((CAST(round(total_revenue * 100) AS HUGEINT) - CAST(round(prev_revenue * 100) AS HUGEINT)) * 10000)
                    + abs(CAST(round(prev_revenue * 100) AS HUGEINT)))
                   // (2 * abs(CAST(round(prev_revenue * 100) AS HUGEINT)))) AS DOUBLE) / 100
         END AS revenue_change
  FROM product_mart
) t WHERE position <= 5
