-- uses: silver, product_mart
SELECT product, count(*) AS points, min(ds) AS first_ds, max(ds) AS last_ds
FROM (SELECT DISTINCT product, make_date(sale_year, sale_month, 1) AS ds FROM product_mart) s
GROUP BY product
