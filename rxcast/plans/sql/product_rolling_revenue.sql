-- uses: silver
WITH m AS (
  SELECT product, make_date(sale_year, sale_month, 1) AS month_start, sum(CAST(revenue AS DECIMAL(18,4))) AS rev
  FROM silver GROUP BY product, sale_year, sale_month
), span AS (SELECT product, min(month_start) AS lo, max(month_start) AS hi FROM m GROUP BY product),
all_months AS (
  SELECT s.product, CAST(g.ms AS DATE) AS month_start
  FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS ms) g
), f AS (SELECT a.product, a.month_start, m.rev FROM all_months a LEFT JOIN m USING (product, month_start))
SELECT product, month_start, coalesce(CAST(round(rev, 2) AS DOUBLE), 0.0) AS month_revenue,
       coalesce(CAST(round(sum(rev) OVER w, 2) AS DOUBLE), 0.0) AS rolling_3m_revenue,
       CAST(count(rev) OVER w AS INTEGER) AS months_with_sales
FROM f WINDOW w AS (PARTITION BY product ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
