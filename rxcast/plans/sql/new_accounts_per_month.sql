-- uses: silver
SELECT product, sale_year, sale_month, count(*) AS active_accounts,
       count(*) FILTER (WHERE sale_year * 12 + sale_month = first_idx) AS new_accounts
FROM (
  SELECT product, account_id, sale_year, sale_month,
         min(sale_year * 12 + sale_month) OVER (PARTITION BY product, account_id) AS first_idx
  FROM (SELECT DISTINCT product, account_id, sale_year, sale_month FROM silver WHERE account_id IS NOT NULL) d
) t
GROUP BY product, sale_year, sale_month
