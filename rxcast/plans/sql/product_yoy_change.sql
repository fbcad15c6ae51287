-- uses: silver
WITH m AS (
  SELECT product, sale_year, sale_month, CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue
  FROM silver GROUP BY product, sale_year, sale_month
), j AS (
  SELECT m.*, p.total_revenue AS prior_year_revenue
  FROM m LEFT JOIN m p ON p.product = m.product AND p.sale_month = m.sale_month AND p.sale_year = m.sale_year - 1
)
SELECT product, sale_year, sale_month, total_revenue, prior_year_revenue,
       CASE WHEN prior_year_revenue <> 0 THEN
         CAST(sign((CAST(round(total_revenue * 100) AS HUGEINT) - CAST(round(prior_year_revenue * 100) AS HUGEINT)) * sign(prior_year_revenue))
              * ((2 * abs((CAST(round(total_revenue * 100) AS HUGEINT) - CAST(round(prior_year_revenue * 100) AS HUGEINT)) * 10000)
                  + abs(CAST(round(prior_year_revenue * 100) AS HUGEINT)))
                 // (2 * abs(CAST(round(prior_year_revenue * 100) AS HUGEINT)))) AS DOUBLE) / 100
       END AS yoy_change
FROM j
