SELECT p.country_id, p.year, p.file_name, p.line_no
FROM panel_rows p
WHERE p.country_id IS NOT NULL AND p.year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM indicator_facts f WHERE f.country_id = p.country_id AND f.year = p.year)
QUALIFY row_number() OVER (PARTITION BY p.country_id, p.year ORDER BY p.file_name, p.line_no) = 1
