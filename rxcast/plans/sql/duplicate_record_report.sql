SELECT record_id, count(*) AS copies,
       count(DISTINCT (record_id, sale_date, product, category, subject_area, sales_team, zip_code, account_id,
                       units_sold, sales_amount, revenue, region, rep_id)) AS versions,
       count(DISTINCT source_file) AS files, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (record_id, sale_date, product, category, subject_area, sales_team, zip_code, account_id,
                       units_sold, sales_amount, revenue, region, rep_id)) > 1 AS conflicting
FROM rx_sales WHERE record_id IS NOT NULL
GROUP BY record_id HAVING count(*) > 1
