WITH recs AS (
  SELECT 'sql' AS store, lower(e.country_name) AS match_key, e.country_name AS Country, f.year AS Year,
         CAST(f.year AS VARCHAR) || '-01-01' AS Date, f.population AS Population, f.per_capita_gni AS Per_capita_GNI,
         f.gdp AS GDP, f.gni_usd AS GNI_USD, f.exports AS Exports, f.imports AS Imports,
         f.final_consumption_expenditure AS Final_consumption_expenditure,
         r.ama_exchange_rate AS AMA_exchange_rate, r.imf_based_exchange_rate AS IMF_exchange_rate,
         CAST(f.id AS VARCHAR) AS record_key
  FROM indicator_facts f JOIN economies e USING (country_id)
  LEFT JOIN rate_facts r ON r.country_id = f.country_id AND r.year = f.year
  UNION ALL
  SELECT 'doc', lower(country_name), country_name, year, CAST(year AS VARCHAR) || '-01-01',
         demographics.population, demographics.per_capita_gni, economic_indicators.gdp, economic_indicators.gni_usd,
         economic_indicators.exports, economic_indicators.imports, economic_indicators.final_consumption_expenditure,
         coalesce(exchange_rates.ama_exchange_rate, trade.ama_exchange_rate),
         coalesce(exchange_rates.imf_based_exchange_rate, trade.imf_exchange_rate), doc_id
  FROM doc_records
),
reqs AS (
  SELECT DISTINCT request_id, store, kind, regexp_replace(country, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS request_country, lower(regexp_replace(country, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS match_key,
         start_date, end_date, CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(try_strptime(start_date, '%Y-%m-%d')) END AS y0, CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(try_strptime(end_date, '%Y-%m-%d')) END AS y1
  FROM api_requests
),
status AS (
  SELECT q.request_id, q.store, q.kind,
         CASE
           WHEN q.kind <> 'range' THEN CASE WHEN EXISTS (SELECT 1 FROM recs r WHERE r.store = q.store AND r.match_key = q.match_key) THEN 'ok' ELSE 'not_found' END
           WHEN q.y0 IS NULL OR q.y1 IS NULL OR q.y1 < q.y0 THEN 'invalid'
           WHEN EXISTS (SELECT 1 FROM recs r WHERE r.store = q.store AND r.match_key = q.match_key AND r.Year BETWEEN q.y0 AND q.y1) THEN 'ok'
           ELSE 'not_found'
         END AS status
  FROM reqs q
)
SELECT store, kind, status, count(*) AS requests FROM status GROUP BY store, kind, status
