SELECT record_id, sale_date,
       upper(trim(product, ' ')) AS product, upper(trim(category, ' ')) AS category,
       upper(trim(subject_area, ' ')) AS subject_area, upper(trim(sales_team, ' ')) AS sales_team,
       zip_code, account_id, units_sold, sales_amount, revenue,
       upper(trim(region, ' ')) AS region, rep_id, source_file, received_at,
       CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
       CAST(quarter(sale_date) AS INTEGER) AS sale_quarter,
       CAST(round(CAST(CAST(revenue / units_sold AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_unit_price,
       TIMESTAMPTZ '2025-01-01 06:00:00+00' AS silver_processed_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY record_id
      ORDER BY received_at NULLS LAST, source_file NULLS LAST, sale_date NULLS LAST, product NULLS LAST,
               category NULLS LAST, subject_area NULLS LAST, sales_team NULLS LAST, zip_code NULLS LAST,
               account_id NULLS LAST, units_sold NULLS LAST, sales_amount NULLS LAST, revenue NULLS LAST,
               region NULLS LAST, rep_id NULLS LAST) AS rn
  FROM (
    SELECT record_id,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           product, category, coalesce(subject_area, 'UNKNOWN') AS subject_area,
           coalesce(sales_team, 'UNKNOWN') AS sales_team, zip_code, account_id, units_sold, sales_amount,
           revenue, coalesce(region, 'UNKNOWN') AS region, coalesce(rep_id, 'UNKNOWN') AS rep_id,
           source_file, received_at
    FROM rx_sales
  ) parsed
  WHERE record_id IS NOT NULL AND sale_date IS NOT NULL AND product IS NOT NULL AND category IS NOT NULL
    AND category <> '' AND revenue IS NOT NULL AND NOT isnan(revenue)
) ranked
WHERE rn = 1 AND revenue > 0 AND units_sold > 0 AND sale_date <= DATE '2025-01-01'
