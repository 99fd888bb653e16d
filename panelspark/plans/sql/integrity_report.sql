SELECT DISTINCT * FROM (
  SELECT 'indicator_facts' AS table_name, 'orphan_country' AS check_name, id AS row_id FROM indicator_facts f
   WHERE NOT EXISTS (SELECT 1 FROM economies e WHERE e.country_id = f.country_id)
  UNION ALL SELECT 'rate_facts', 'orphan_country', id FROM rate_facts r
   WHERE NOT EXISTS (SELECT 1 FROM economies e WHERE e.country_id = r.country_id)
  UNION ALL SELECT 'indicator_facts', 'duplicate_key', id FROM indicator_facts
   QUALIFY count(*) OVER (PARTITION BY country_id, year) > 1
  UNION ALL SELECT 'rate_facts', 'duplicate_key', id FROM rate_facts
   QUALIFY count(*) OVER (PARTITION BY country_id, year) > 1
  UNION ALL SELECT 'indicator_facts', 'duplicate_id', id FROM indicator_facts QUALIFY count(*) OVER (PARTITION BY id) > 1
  UNION ALL SELECT 'rate_facts', 'duplicate_id', id FROM rate_facts QUALIFY count(*) OVER (PARTITION BY id) > 1
  UNION ALL SELECT 'economies', 'duplicate_id', country_id FROM economies QUALIFY count(*) OVER (PARTITION BY country_id) > 1
  UNION ALL SELECT 'indicator_facts', 'missing_rates', id FROM indicator_facts f
   WHERE NOT EXISTS (SELECT 1 FROM rate_facts r WHERE r.country_id = f.country_id AND r.year = f.year)
  UNION ALL SELECT 'rate_facts', 'missing_indicators', id FROM rate_facts r
   WHERE NOT EXISTS (SELECT 1 FROM indicator_facts f WHERE r.country_id = f.country_id AND r.year = f.year)
  UNION ALL SELECT 'economies', 'blank_name', country_id FROM economies
   WHERE regexp_replace(coalesce(country_name, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''
)
