-- uses: silver, product_mart; approximate
WITH s AS (
  SELECT product, make_date(sale_year, sale_month, 1) AS ds,
         CAST(round(sum(CAST(total_revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS y
  FROM product_mart GROUP BY product, sale_year, sale_month
), fut AS (
  SELECT product, CAST(max(ds) + to_months(CAST(k AS INTEGER)) AS DATE) AS ds, CAST(NULL AS DOUBLE) AS y, true AS future
  FROM s, range(1, 7) r(k) GROUP BY product, k
), a AS (
  SELECT product, ds, y, false AS future FROM s UNION ALL SELECT * FROM fut
), b AS (
  SELECT *, CAST((year(ds) - 2023) * 12 + month(ds) - 1 AS DOUBLE) AS t, month(ds) AS c FROM a
), c1 AS (
  SELECT *, count(y) OVER k AS n, count(DISTINCT c) FILTER (WHERE y IS NOT NULL) OVER k AS m,
         avg(t) FILTER (WHERE y IS NOT NULL) OVER k AS tbar, avg(y) OVER k AS ybar,
         count(y) OVER kc AS n_c, avg(t) FILTER (WHERE y IS NOT NULL) OVER kc AS tbar_c, avg(y) OVER kc AS ybar_c
  FROM b WINDOW k AS (PARTITION BY product), kc AS (PARTITION BY product, c)
), c2 AS (
  SELECT *, (n > m + 1 AND NOT bool_or(future AND n_c = 0) OVER (PARTITION BY product)) AS seasonal FROM c1
), c3 AS (
  SELECT *, CASE WHEN seasonal THEN n_c ELSE n END AS g_n, CASE WHEN seasonal THEN tbar_c ELSE tbar END AS g_t,
         CASE WHEN seasonal THEN ybar_c ELSE ybar END AS g_y, CASE WHEN seasonal THEN n - m - 1 ELSE n - 2 END AS dof
  FROM c2
), c4 AS (
  SELECT *, sum(CASE WHEN y IS NOT NULL THEN (t - g_t) * (t - g_t) END) OVER (PARTITION BY product) AS sxx,
         sum(CASE WHEN y IS NOT NULL THEN (t - g_t) * (y - g_y) END) OVER (PARTITION BY product) AS sxy
  FROM c3
), c5 AS (
  SELECT *, g_y + (CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0 END) * (t - g_t) AS yhat FROM c4
), c6 AS (
  SELECT *, sum(CASE WHEN y IS NOT NULL THEN (y - yhat) * (y - yhat) END) OVER (PARTITION BY product) AS rss FROM c5
)
SELECT ds AS date,
       CASE WHEN n >= 2 THEN round_even(yhat, 2) END AS forecasted_revenue,
       CASE WHEN n >= 2 AND dof > 0 THEN round_even(yhat - 1.96 * sqrt(rss / dof * (1 + 1 / g_n + CASE WHEN sxx > 0 THEN (t - g_t) * (t - g_t) / sxx ELSE 0 END)), 2) END AS lower_bound,
       CASE WHEN n >= 2 AND dof > 0 THEN round_even(yhat + 1.96 * sqrt(rss / dof * (1 + 1 / g_n + CASE WHEN sxx > 0 THEN (t - g_t) * (t - g_t) / sxx ELSE 0 END)), 2) END AS upper_bound,
       product
FROM c6
