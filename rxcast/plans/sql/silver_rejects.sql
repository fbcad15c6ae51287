WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS d,
         (record_id IS NULL OR sale_date IS NULL OR product IS NULL OR category IS NULL OR category = ''
          OR revenue IS NULL OR isnan(revenue)) AS missing
  FROM rx_sales
), ranked AS (
  SELECT *, CASE WHEN NOT missing AND d IS NOT NULL THEN row_number() OVER (
      PARTITION BY record_id, (NOT missing AND d IS NOT NULL)
      ORDER BY received_at NULLS LAST, source_file NULLS LAST, d NULLS LAST, product NULLS LAST,
               category NULLS LAST, coalesce(subject_area, 'UNKNOWN') NULLS LAST, coalesce(sales_team, 'UNKNOWN') NULLS LAST,
               zip_code NULLS LAST, account_id NULLS LAST, units_sold NULLS LAST, sales_amount NULLS LAST,
               revenue NULLS LAST, coalesce(region, 'UNKNOWN') NULLS LAST, coalesce(rep_id, 'UNKNOWN') NULLS LAST) END AS rn
  FROM parsed
)
SELECT record_id, sale_date, product, category, subject_area, sales_team, zip_code, account_id, units_sold,
       sales_amount, revenue, region, rep_id, source_file, received_at, reason
FROM (
  SELECT *, CASE WHEN missing THEN 'missing_field'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN rn > 1 THEN 'duplicate'
                 WHEN NOT (revenue > 0) THEN 'revenue_not_positive'
                 WHEN units_sold IS NULL OR NOT (units_sold > 0) THEN 'units_not_positive'
                 WHEN d > DATE '2025-01-01' THEN 'future_date' END AS reason
  FROM ranked
) t WHERE reason IS NOT NULL
