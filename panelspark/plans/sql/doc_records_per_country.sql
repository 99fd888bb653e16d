WITH g AS (SELECT country_name, count(*) AS record_count FROM doc_records GROUP BY country_name)
SELECT CAST(row_number() OVER (ORDER BY record_count DESC, country_name ASC NULLS LAST) AS INTEGER) AS rank,
       country_name, record_count
FROM g QUALIFY rank <= 10
