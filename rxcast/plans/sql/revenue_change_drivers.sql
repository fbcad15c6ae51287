-- uses: silver
SELECT product, region, CAST(round(o, 2) AS DOUBLE) AS old_revenue, CAST(round(n, 2) AS DOUBLE) AS new_revenue,
       CASE WHEN ou = 0 OR nu = 0 THEN CAST(round(n - o, 2) AS DOUBLE)
            ELSE CAST(sign(nu - ou) * ((2 * abs(nu - ou) * oc + 100 * ou) // (200 * ou)) AS DOUBLE) / 100 END AS volume_effect,
       CASE WHEN ou = 0 OR nu = 0 THEN 0.0
            ELSE CAST(sign(nc * ou - oc * nu) * ((2 * abs(nc * ou - oc * nu) + 100 * ou) // (200 * ou)) AS DOUBLE) / 100 END AS price_effect
FROM (
  SELECT *, CAST(o * 10000 AS HUGEINT) AS oc, CAST(n * 10000 AS HUGEINT) AS nc
  FROM (SELECT product, region,
               coalesce(sum(CAST(revenue AS DECIMAL(18,4))) FILTER (WHERE sale_year = 2023), 0) AS o,
               coalesce(sum(CAST(revenue AS DECIMAL(18,4))) FILTER (WHERE sale_year = 2024), 0) AS n,
               coalesce(sum(units_sold) FILTER (WHERE sale_year = 2023), 0) AS ou,
               coalesce(sum(units_sold) FILTER (WHERE sale_year = 2024), 0) AS nu
        FROM silver WHERE sale_year IN (2023, 2024) GROUP BY product, region) sums
) t
