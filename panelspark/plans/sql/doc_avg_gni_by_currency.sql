WITH g AS (
  SELECT currency, avg(demographics.per_capita_gni) AS avg_gni, count(*) AS num_countries
  FROM doc_records WHERE year = 2021 AND demographics.per_capita_gni IS NOT NULL
  GROUP BY currency
)
SELECT CAST(row_number() OVER (ORDER BY avg_gni DESC, currency ASC NULLS LAST) AS INTEGER) AS rank,
       currency, avg_gni, num_countries
FROM g QUALIFY rank <= 10
