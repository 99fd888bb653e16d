WITH clean AS (
  SELECT file_name, line_no, country_id, regexp_replace(country_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country_name, regexp_replace(currency, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS currency, year,
         CASE WHEN isnan(ama_exchange_rate) THEN NULL ELSE ama_exchange_rate END AS ama_exchange_rate, CASE WHEN isnan(imf_based_exchange_rate) THEN NULL ELSE imf_based_exchange_rate END AS imf_based_exchange_rate, CASE WHEN isnan(population) THEN NULL ELSE population END AS population, CASE WHEN isnan(per_capita_gni) THEN NULL ELSE per_capita_gni END AS per_capita_gni, CASE WHEN isnan(gdp) THEN NULL ELSE gdp END AS gdp, CASE WHEN isnan(gni_usd) THEN NULL ELSE gni_usd END AS gni_usd, CASE WHEN isnan(exports) THEN NULL ELSE exports END AS exports, CASE WHEN isnan(imports) THEN NULL ELSE imports END AS imports, CASE WHEN isnan(final_consumption_expenditure) THEN NULL ELSE final_consumption_expenditure END AS final_consumption_expenditure, CASE WHEN isnan(government_consumption) THEN NULL ELSE government_consumption END AS government_consumption, CASE WHEN isnan(household_consumption) THEN NULL ELSE household_consumption END AS household_consumption, CASE WHEN isnan(gross_capital_formation) THEN NULL ELSE gross_capital_formation END AS gross_capital_formation, CASE WHEN isnan(gross_fixed_capital_formation) THEN NULL ELSE gross_fixed_capital_formation END AS gross_fixed_capital_formation, CASE WHEN isnan(changes_in_inventories) THEN NULL ELSE changes_in_inventories END AS changes_in_inventories, CASE WHEN isnan(agriculture) THEN NULL ELSE agriculture END AS agriculture, CASE WHEN isnan(manufacturing) THEN NULL ELSE manufacturing END AS manufacturing, CASE WHEN isnan(mining_manufacturing_utilities) THEN NULL ELSE mining_manufacturing_utilities END AS mining_manufacturing_utilities, CASE WHEN isnan(construction) THEN NULL ELSE construction END AS construction, CASE WHEN isnan(transport_storage_communication) THEN NULL ELSE transport_storage_communication END AS transport_storage_communication, CASE WHEN isnan(wholesale_retail) THEN NULL ELSE wholesale_retail END AS wholesale_retail, CASE WHEN isnan(other_activities) THEN NULL ELSE other_activities END AS other_activities, CASE WHEN isnan(total_value_added) THEN NULL ELSE total_value_added END AS total_value_added
  FROM panel_rows WHERE country_id IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_id, year ORDER BY file_name, line_no) = 1
)
SELECT * FROM clean
