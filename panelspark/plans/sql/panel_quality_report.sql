WITH lines AS (SELECT DISTINCT file_name, line_no, country_id, year FROM panel_rows),
revised AS (
  SELECT file_name, count(*) AS revised_keys FROM (
    SELECT file_name, row_number() OVER (PARTITION BY country_id, year ORDER BY file_name, line_no) AS rk
    FROM lines WHERE country_id IS NOT NULL AND year IS NOT NULL
  ) WHERE rk > 1 GROUP BY file_name
),
per_file AS (
  SELECT file_name, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
         count(DISTINCT CASE WHEN country_id IS NULL OR year IS NULL THEN line_no END) AS missing_key_lines,
         count(DISTINCT country_id) AS economies, min(year) AS min_year, max(year) AS max_year
  FROM panel_rows GROUP BY file_name
)
SELECT p.file_name, p.lines, p.distinct_lines, p.lines - p.distinct_lines AS repeated_lines, p.missing_key_lines,
       coalesce(r.revised_keys, 0) AS revised_keys, p.economies, p.min_year, p.max_year
FROM per_file p LEFT JOIN revised r USING (file_name)
