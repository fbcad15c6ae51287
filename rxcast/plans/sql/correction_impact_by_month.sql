-- uses: silver
WITH prepared AS (
  SELECT record_id, d AS sale_date, product, category, coalesce(subject_area, 'UNKNOWN') AS subject_area,
         coalesce(sales_team, 'UNKNOWN') AS sales_team, zip_code, account_id, units_sold, sales_amount, revenue,
         coalesce(region, 'UNKNOWN') AS region, coalesce(rep_id, 'UNKNOWN') AS rep_id, received_at, source_file
  FROM (SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS d FROM rx_sales) p
  WHERE record_id IS NOT NULL AND d IS NOT NULL AND product IS NOT NULL AND category IS NOT NULL
    AND category <> '' AND revenue IS NOT NULL AND NOT isnan(revenue)
), latest AS (
  SELECT upper(trim(product, ' ')) AS product, revenue, CAST(year(sale_date) AS INTEGER) AS sale_year,
         CAST(month(sale_date) AS INTEGER) AS sale_month
  FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, source_file DESC,
        sale_date NULLS LAST, product NULLS LAST, category NULLS LAST, subject_area NULLS LAST,
        sales_team NULLS LAST, zip_code NULLS LAST, account_id NULLS LAST, units_sold NULLS LAST,
        sales_amount NULLS LAST, revenue NULLS LAST, region NULLS LAST, rep_id NULLS LAST) AS rn
    FROM prepared
  ) t WHERE rn = 1 AND revenue > 0 AND units_sold > 0 AND sale_date <= DATE '2025-01-01'
), f AS (SELECT sale_year, sale_month, product, count(*) AS n, sum(CAST(revenue AS DECIMAL(18,4))) AS r FROM silver GROUP BY 1, 2, 3),
l AS (SELECT sale_year, sale_month, product, count(*) AS n, sum(CAST(revenue AS DECIMAL(18,4))) AS r FROM latest GROUP BY 1, 2, 3)
SELECT coalesce(f.sale_year, l.sale_year) AS sale_year, coalesce(f.sale_month, l.sale_month) AS sale_month,
       coalesce(f.product, l.product) AS product, coalesce(f.n, 0) AS first_records, coalesce(l.n, 0) AS latest_records,
       CAST(round(coalesce(f.r, 0), 2) AS DOUBLE) AS first_revenue, CAST(round(coalesce(l.r, 0), 2) AS DOUBLE) AS latest_revenue,
       CAST(round(coalesce(l.r, 0) - coalesce(f.r, 0), 2) AS DOUBLE) AS revenue_delta
FROM f FULL OUTER JOIN l ON f.sale_year = l.sale_year AND f.sale_month = l.sale_month AND f.product = l.product
