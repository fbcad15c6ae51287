-- uses: silver, product_mart, team_mart
SELECT s.category, s.silver_rows, s.silver_units, p.product_rows, p.product_units, t.team_rows, t.team_units,
       (s.silver_rows = p.product_rows AND s.silver_rows = t.team_rows
        AND s.silver_units = p.product_units AND s.silver_units = t.team_units) AS balanced
FROM (SELECT category, count(*) AS silver_rows, CAST(sum(units_sold) AS BIGINT) AS silver_units FROM silver GROUP BY 1) s
JOIN (SELECT category, CAST(sum(record_count) AS BIGINT) AS product_rows, CAST(sum(total_units) AS BIGINT) AS product_units
      FROM product_mart GROUP BY 1) p USING (category)
JOIN (SELECT category, CAST(sum(record_count) AS BIGINT) AS team_rows, CAST(sum(total_units) AS BIGINT) AS team_units
      FROM team_mart GROUP BY 1) t USING (category)
