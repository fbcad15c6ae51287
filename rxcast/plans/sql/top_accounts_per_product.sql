-- uses: silver
SELECT * FROM (
  SELECT product, account_id, revenue, row_count,
         CAST(rank() OVER (PARTITION BY product ORDER BY revenue DESC) AS INTEGER) AS account_rank
  FROM (
    SELECT product, account_id, CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue,
           count(*) AS row_count
    FROM silver WHERE account_id IS NOT NULL GROUP BY product, account_id
  ) a
) r WHERE account_rank <= 10
