-- uses: silver, product_mart
SELECT sale_year, sale_month, revenue_rank, category, product, subject_area, total_revenue
FROM product_mart WHERE revenue_rank <= 3
