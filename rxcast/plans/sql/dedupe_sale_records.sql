SELECT record_id, sale_date, product, category, subject_area, sales_team, zip_code, account_id, units_sold,
       sales_amount, revenue, region, rep_id, source_file, received_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY record_id
      ORDER BY received_at NULLS LAST, source_file NULLS LAST, sale_date NULLS LAST, product NULLS LAST,
               category NULLS LAST, subject_area NULLS LAST, sales_team NULLS LAST, zip_code NULLS LAST,
               account_id NULLS LAST, units_sold NULLS LAST, sales_amount NULLS LAST, revenue NULLS LAST,
               region NULLS LAST, rep_id NULLS LAST) AS rn
  FROM rx_sales WHERE record_id IS NOT NULL
) t
WHERE rn = 1
