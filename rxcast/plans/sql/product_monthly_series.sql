-- uses: silver, product_mart
SELECT product, make_date(sale_year, sale_month, 1) AS ds,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS y
FROM product_mart GROUP BY product, sale_year, sale_month
