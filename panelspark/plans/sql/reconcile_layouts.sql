WITH s AS (
  SELECT lower(regexp_replace(e.country_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key,
         f.year, f.gdp
  FROM indicator_facts f JOIN economies e USING (country_id)
),
d AS (
  SELECT lower(regexp_replace(country_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS name_key,
         year, economic_indicators.gdp AS gdp
  FROM doc_records
),
keys AS (SELECT name_key, year FROM s UNION SELECT name_key, year FROM d),
counted AS (
  SELECT k.name_key, k.year,
         (SELECT count(*) FROM s WHERE s.name_key IS NOT DISTINCT FROM k.name_key AND s.year IS NOT DISTINCT FROM k.year) AS sql_count,
         (SELECT count(*) FROM d WHERE d.name_key IS NOT DISTINCT FROM k.name_key AND d.year IS NOT DISTINCT FROM k.year) AS doc_count,
         EXISTS (SELECT 1 FROM s JOIN d ON s.name_key = d.name_key AND s.year = d.year
                 WHERE s.name_key = k.name_key AND s.year = k.year AND s.gdp IS DISTINCT FROM d.gdp) AS gdp_mismatch
  FROM keys k
)
SELECT name_key, year, sql_count, doc_count, coalesce(gdp_mismatch, false) AS gdp_mismatch
FROM counted WHERE sql_count <> doc_count OR gdp_mismatch
