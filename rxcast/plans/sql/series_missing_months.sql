-- uses: silver, product_mart
WITH p AS (SELECT DISTINCT product, subject_area, make_date(sale_year, sale_month, 1) AS m FROM product_mart),
     span AS (SELECT product, subject_area, min(m) AS lo, max(m) AS hi FROM p GROUP BY 1, 2)
SELECT s.product, s.subject_area, CAST(g.month_start AS DATE) AS month_start
FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS month_start) g
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product = s.product AND p.subject_area = s.subject_area
                  AND p.m = CAST(g.month_start AS DATE))
