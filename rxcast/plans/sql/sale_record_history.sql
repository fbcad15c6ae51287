WITH landed AS (
  SELECT *, row_number() OVER (
    PARTITION BY record_id, received_at
    ORDER BY source_file DESC, sale_date DESC NULLS LAST, product DESC NULLS LAST, category DESC NULLS LAST,
      subject_area DESC NULLS LAST, sales_team DESC NULLS LAST, zip_code DESC NULLS LAST, account_id DESC NULLS LAST,
      units_sold DESC NULLS LAST, sales_amount DESC NULLS LAST, revenue DESC NULLS LAST, region DESC NULLS LAST,
      rep_id DESC NULLS LAST) AS place
  FROM rx_sales
  WHERE record_id IS NOT NULL
),
compared AS (
  SELECT *,
    row(sale_date, product, category, subject_area, sales_team, zip_code, account_id, units_sold, sales_amount, revenue, region, rep_id) AS fields,
    lag(row(sale_date, product, category, subject_area, sales_team, zip_code, account_id, units_sold, sales_amount, revenue, region, rep_id))
      OVER (PARTITION BY record_id ORDER BY received_at) AS before,
    row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS delivery
  FROM landed
  WHERE place = 1
)
SELECT record_id, sale_date, product, category, subject_area, sales_team, zip_code, account_id, units_sold, sales_amount,
  revenue, region, rep_id, source_file,
  CAST(row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS INTEGER) AS version_no,
  received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY record_id ORDER BY received_at) AS valid_to,
  lead(received_at) OVER (PARTITION BY record_id ORDER BY received_at) IS NULL AS is_current
FROM compared
WHERE delivery = 1 OR fields IS DISTINCT FROM before
