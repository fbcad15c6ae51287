-- uses: silver, team_mart
SELECT sale_year, sale_month, sales_team, category, total_revenue, total_units, record_count, avg_unit_price,
       prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN
         CAST(sign((CAST(round(total_revenue * 100) AS HUGEINT) - CAST(round(prev_revenue * 100) AS HUGEINT)) * sign(prev_revenue))
              * ((2 * abs((CAST(round(total_revenue * 100) AS HUGEINT) - CAST(round(prev_revenue * 100) AS HUGEINT)) * 10000)
                  + abs(CAST(round(prev_revenue * 100) AS HUGEINT)))
                 // (2 * abs(CAST(round(prev_revenue * 100) AS HUGEINT)))) AS DOUBLE) / 100
       END AS revenue_change
FROM (SELECT *, lag(total_revenue) OVER (PARTITION BY sales_team, category ORDER BY sale_year, sale_month) AS prev_revenue
      FROM team_mart) t
