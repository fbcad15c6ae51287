SELECT CAST(year(d) AS INTEGER) AS sale_year, CAST(month(d) AS INTEGER) AS sale_month, count(*) AS row_total,
       count(*) FILTER (WHERE late) AS late_rows,
       coalesce(CAST(round(sum(CASE WHEN late AND NOT isnan(revenue) THEN CAST(revenue AS DECIMAL(18,4)) END), 2) AS DOUBLE), 0.0)
         AS late_revenue,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM (
  SELECT CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS d, revenue,
         CAST(timezone('UTC', received_at) AS DATE) > last_day(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)) AS late
  FROM rx_sales WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
) t
WHERE d IS NOT NULL
GROUP BY 1, 2
