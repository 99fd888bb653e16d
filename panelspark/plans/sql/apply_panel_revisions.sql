WITH cells AS (
  UNPIVOT (SELECT * EXCLUDE (country_name, currency) REPLACE (trunc(population) AS population) FROM panel_rows)
  ON COLUMNS(* EXCLUDE (file_name, line_no, country_id, year)) INTO NAME field VALUE value
), newest AS (
  SELECT country_id, year, field, max(struct_pack(file_name, line_no, value)) AS found
  FROM cells WHERE NOT isnan(value) AND country_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), stored AS (
  FROM (SELECT * REPLACE (population::DOUBLE AS population) FROM indicator_facts)
  UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, country_id, year))))
  UNION ALL BY NAME
  FROM rate_facts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, country_id, year))))
)
SELECT field, id AS record_id, country_id, year, CASE WHEN NOT isnan(stored.value) THEN stored.value END AS old_value,
       found.value AS new_value, found.file_name AS file_name, found.line_no AS line_no
FROM stored JOIN newest USING (country_id, year, field)
WHERE stored.value IS DISTINCT FROM found.value
