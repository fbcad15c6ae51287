-- uses: silver
SELECT v.domain, v.value, count(*) AS row_count
FROM (
  SELECT 'subject_area' AS domain, subject_area AS value FROM silver
  UNION ALL SELECT 'sales_team', sales_team FROM silver
  UNION ALL SELECT 'region', region FROM silver
  UNION ALL SELECT 'zip_code', zip_code FROM silver WHERE zip_code IS NOT NULL
) v
WHERE NOT EXISTS (SELECT 1 FROM domain_values d WHERE d.domain = v.domain AND d.value = v.value)
GROUP BY v.domain, v.value
