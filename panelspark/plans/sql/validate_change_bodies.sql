WITH c AS (SELECT DISTINCT change_id, store, op, record_id, doc_id, CASE WHEN json_valid(body) THEN body END AS body FROM record_changes),
e AS (
  SELECT change_id, store, op,
    CASE
      WHEN op IN ('patch', 'delete') AND ((store = 'sql' AND record_id IS NULL) OR (store = 'doc' AND NOT coalesce(regexp_full_match(doc_id, '[0-9A-Fa-f]{24}'), false))) THEN 'bad_target'
      WHEN op IN ('create', 'patch') AND (body IS NULL OR json_type(body) <> 'OBJECT') THEN 'bad_json'
      WHEN op = 'create' AND NOT coalesce(json_type(body, '$."country_name"') = 'VARCHAR' AND regexp_replace(json_extract_string(body, '$.country_name'), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '', false) THEN 'missing_name'
      WHEN op = 'create' AND NOT coalesce((json_type(body, '$."year"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT') AND TRY_CAST(json_extract(body, '$.year') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.year') AS DOUBLE))), false) THEN 'bad_year'
      WHEN op = 'create' AND NOT ((json_type(body, '$."population"') IS NULL OR json_type(body, '$."population"') = 'NULL' OR json_type(body, '$."population"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."per_capita_gni"') IS NULL OR json_type(body, '$."per_capita_gni"') = 'NULL' OR json_type(body, '$."per_capita_gni"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gdp"') IS NULL OR json_type(body, '$."gdp"') = 'NULL' OR json_type(body, '$."gdp"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gni_usd"') IS NULL OR json_type(body, '$."gni_usd"') = 'NULL' OR json_type(body, '$."gni_usd"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."exports"') IS NULL OR json_type(body, '$."exports"') = 'NULL' OR json_type(body, '$."exports"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."imports"') IS NULL OR json_type(body, '$."imports"') = 'NULL' OR json_type(body, '$."imports"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."final_consumption_expenditure"') IS NULL OR json_type(body, '$."final_consumption_expenditure"') = 'NULL' OR json_type(body, '$."final_consumption_expenditure"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."government_consumption"') IS NULL OR json_type(body, '$."government_consumption"') = 'NULL' OR json_type(body, '$."government_consumption"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."household_consumption"') IS NULL OR json_type(body, '$."household_consumption"') = 'NULL' OR json_type(body, '$."household_consumption"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gross_capital_formation"') IS NULL OR json_type(body, '$."gross_capital_formation"') = 'NULL' OR json_type(body, '$."gross_capital_formation"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gross_fixed_capital_formation"') IS NULL OR json_type(body, '$."gross_fixed_capital_formation"') = 'NULL' OR json_type(body, '$."gross_fixed_capital_formation"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."changes_in_inventories"') IS NULL OR json_type(body, '$."changes_in_inventories"') = 'NULL' OR json_type(body, '$."changes_in_inventories"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."agriculture"') IS NULL OR json_type(body, '$."agriculture"') = 'NULL' OR json_type(body, '$."agriculture"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."manufacturing"') IS NULL OR json_type(body, '$."manufacturing"') = 'NULL' OR json_type(body, '$."manufacturing"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."mining_manufacturing_utilities"') IS NULL OR json_type(body, '$."mining_manufacturing_utilities"') = 'NULL' OR json_type(body, '$."mining_manufacturing_utilities"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."construction"') IS NULL OR json_type(body, '$."construction"') = 'NULL' OR json_type(body, '$."construction"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."transport_storage_communication"') IS NULL OR json_type(body, '$."transport_storage_communication"') = 'NULL' OR json_type(body, '$."transport_storage_communication"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."wholesale_retail"') IS NULL OR json_type(body, '$."wholesale_retail"') = 'NULL' OR json_type(body, '$."wholesale_retail"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."other_activities"') IS NULL OR json_type(body, '$."other_activities"') = 'NULL' OR json_type(body, '$."other_activities"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."total_value_added"') IS NULL OR json_type(body, '$."total_value_added"') = 'NULL' OR json_type(body, '$."total_value_added"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."ama_exchange_rate"') IS NULL OR json_type(body, '$."ama_exchange_rate"') = 'NULL' OR json_type(body, '$."ama_exchange_rate"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."imf_exchange_rate"') IS NULL OR json_type(body, '$."imf_exchange_rate"') = 'NULL' OR json_type(body, '$."imf_exchange_rate"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT'))) THEN 'bad_number'
      WHEN op = 'patch' AND NOT ((json_type(body, '$."population"') IS NULL OR json_type(body, '$."population"') = 'NULL' OR json_type(body, '$."population"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."per_capita_gni"') IS NULL OR json_type(body, '$."per_capita_gni"') = 'NULL' OR json_type(body, '$."per_capita_gni"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gdp"') IS NULL OR json_type(body, '$."gdp"') = 'NULL' OR json_type(body, '$."gdp"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gni_usd"') IS NULL OR json_type(body, '$."gni_usd"') = 'NULL' OR json_type(body, '$."gni_usd"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."exports"') IS NULL OR json_type(body, '$."exports"') = 'NULL' OR json_type(body, '$."exports"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."imports"') IS NULL OR json_type(body, '$."imports"') = 'NULL' OR json_type(body, '$."imports"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."final_consumption_expenditure"') IS NULL OR json_type(body, '$."final_consumption_expenditure"') = 'NULL' OR json_type(body, '$."final_consumption_expenditure"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."government_consumption"') IS NULL OR json_type(body, '$."government_consumption"') = 'NULL' OR json_type(body, '$."government_consumption"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."household_consumption"') IS NULL OR json_type(body, '$."household_consumption"') = 'NULL' OR json_type(body, '$."household_consumption"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gross_capital_formation"') IS NULL OR json_type(body, '$."gross_capital_formation"') = 'NULL' OR json_type(body, '$."gross_capital_formation"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."gross_fixed_capital_formation"') IS NULL OR json_type(body, '$."gross_fixed_capital_formation"') = 'NULL' OR json_type(body, '$."gross_fixed_capital_formation"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."ama_exchange_rate"') IS NULL OR json_type(body, '$."ama_exchange_rate"') = 'NULL' OR json_type(body, '$."ama_exchange_rate"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT')) AND (json_type(body, '$."imf_exchange_rate"') IS NULL OR json_type(body, '$."imf_exchange_rate"') = 'NULL' OR json_type(body, '$."imf_exchange_rate"') IN ('TINYINT','SMALLINT','INTEGER','BIGINT','UBIGINT','UINTEGER','HUGEINT','DOUBLE','FLOAT'))) THEN 'bad_number'
      WHEN op = 'patch' AND NOT ((json_type(body, '$."population"') IS NOT NULL AND json_type(body, '$."population"') <> 'NULL') OR (json_type(body, '$."per_capita_gni"') IS NOT NULL AND json_type(body, '$."per_capita_gni"') <> 'NULL') OR (json_type(body, '$."gdp"') IS NOT NULL AND json_type(body, '$."gdp"') <> 'NULL') OR (json_type(body, '$."gni_usd"') IS NOT NULL AND json_type(body, '$."gni_usd"') <> 'NULL') OR (json_type(body, '$."exports"') IS NOT NULL AND json_type(body, '$."exports"') <> 'NULL') OR (json_type(body, '$."imports"') IS NOT NULL AND json_type(body, '$."imports"') <> 'NULL') OR (json_type(body, '$."final_consumption_expenditure"') IS NOT NULL AND json_type(body, '$."final_consumption_expenditure"') <> 'NULL') OR (json_type(body, '$."government_consumption"') IS NOT NULL AND json_type(body, '$."government_consumption"') <> 'NULL') OR (json_type(body, '$."household_consumption"') IS NOT NULL AND json_type(body, '$."household_consumption"') <> 'NULL') OR (json_type(body, '$."gross_capital_formation"') IS NOT NULL AND json_type(body, '$."gross_capital_formation"') <> 'NULL') OR (json_type(body, '$."gross_fixed_capital_formation"') IS NOT NULL AND json_type(body, '$."gross_fixed_capital_formation"') <> 'NULL') OR (json_type(body, '$."ama_exchange_rate"') IS NOT NULL AND json_type(body, '$."ama_exchange_rate"') <> 'NULL') OR (json_type(body, '$."imf_exchange_rate"') IS NOT NULL AND json_type(body, '$."imf_exchange_rate"') <> 'NULL')) THEN 'empty_patch'
    END AS error
  FROM c
)
SELECT change_id, store, op, error IS NULL AS is_valid, error FROM e
