-- uses: silver, product_mart
WITH s AS (SELECT DISTINCT product, make_date(sale_year, sale_month, 1) AS ds FROM product_mart)
SELECT product, ds AS date, false AS is_future FROM s
UNION ALL
SELECT product, CAST(last_ds + to_months(CAST(k AS INTEGER)) AS DATE) AS date, true AS is_future
FROM (SELECT product, max(ds) AS last_ds FROM s GROUP BY product) l, range(1, 7) r(k)
