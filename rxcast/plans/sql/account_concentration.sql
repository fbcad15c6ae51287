-- uses: silver
WITH per AS (
  SELECT sale_year, sale_month, account_id, sum(CAST(revenue AS DECIMAL(18,4))) AS rev
  FROM silver WHERE account_id IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_year, sale_month ORDER BY rev DESC, account_id) AS pos FROM per
), tops AS (
  SELECT sale_year, sale_month, sum(rev) FILTER (WHERE pos <= 1) AS t1, sum(rev) FILTER (WHERE pos <= 10) AS t10
  FROM ranked GROUP BY 1, 2
), tot AS (
  SELECT sale_year, sale_month, count(DISTINCT account_id) AS accounts, sum(CAST(revenue AS DECIMAL(18,4))) AS total
  FROM silver GROUP BY 1, 2
)
SELECT tot.sale_year, tot.sale_month, accounts, CAST(round(total, 2) AS DOUBLE) AS total_revenue,
       CAST(sign(CAST(coalesce(t1, 0) * 10000 AS HUGEINT)) * ((2 * abs(CAST(coalesce(t1, 0) * 10000 AS HUGEINT)) * 10000 + abs(CAST(total * 10000 AS HUGEINT))) // (2 * abs(CAST(total * 10000 AS HUGEINT)))) AS DOUBLE) / 10000 AS top1_share,
       CAST(sign(CAST(coalesce(t10, 0) * 10000 AS HUGEINT)) * ((2 * abs(CAST(coalesce(t10, 0) * 10000 AS HUGEINT)) * 10000 + abs(CAST(total * 10000 AS HUGEINT))) // (2 * abs(CAST(total * 10000 AS HUGEINT)))) AS DOUBLE) / 10000 AS top10_share
FROM tot LEFT JOIN tops USING (sale_year, sale_month)
