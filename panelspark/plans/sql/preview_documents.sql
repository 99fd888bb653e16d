SELECT doc_id, country_id, country_name, currency, year,
       exchange_rates IS NOT NULL AS has_exchange_rates, exchange_rates.ama_exchange_rate, exchange_rates.imf_based_exchange_rate,
       demographics IS NOT NULL AS has_demographics, demographics.population, demographics.per_capita_gni,
       economic_indicators IS NOT NULL AS has_economic_indicators, economic_indicators.gdp, economic_indicators.gni_usd,
       economic_indicators.exports, economic_indicators.imports, economic_indicators.final_consumption_expenditure,
       economic_indicators.government_consumption, economic_indicators.household_consumption,
       economic_indicators.gross_capital_formation, economic_indicators.gross_fixed_capital_formation,
       economic_indicators.changes_in_inventories,
       sector_breakdown IS NOT NULL AS has_sector_breakdown, sector_breakdown.agriculture, sector_breakdown.manufacturing,
       sector_breakdown.construction, sector_breakdown.wholesale_retail, sector_breakdown.transport_storage_communication,
       sector_breakdown.other_activities, sector_breakdown.mining_manufacturing_utilities, sector_breakdown.total_value_added,
       trade IS NOT NULL AS has_trade, trade.ama_exchange_rate AS trade_ama_exchange_rate, trade.imf_exchange_rate AS trade_imf_exchange_rate
FROM doc_records ORDER BY doc_id LIMIT 2
