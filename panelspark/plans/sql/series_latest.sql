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
latest AS (
  SELECT * FROM recs QUALIFY row_number() OVER (PARTITION BY store, match_key ORDER BY Year DESC NULLS LAST, record_key) = 1
),
reqs AS (
  SELECT DISTINCT ON (request_id) request_id, store,
         lower(regexp_replace(country, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS match_key
  FROM api_requests WHERE kind = 'latest'
)
SELECT q.request_id, q.store, CASE WHEN l.record_key IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       l.Country, l.Year, l.Date, l.Population, l.Per_capita_GNI, l.GDP, l.GNI_USD, l.Exports, l.Imports,
       l.Final_consumption_expenditure, l.AMA_exchange_rate, l.IMF_exchange_rate, l.record_key
FROM reqs q LEFT JOIN latest l ON l.store = q.store AND l.match_key = q.match_key
