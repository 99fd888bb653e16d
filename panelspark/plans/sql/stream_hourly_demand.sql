SELECT date_trunc('hour', received_at) AS hour_start, store,
       lower(trim(country, (SELECT string_agg(chr(c::INTEGER), '') FROM (SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288] || range(8192, 8203)) AS c)))) AS country_key,
       count(*) AS requests, count(*) FILTER (date_trunc('hour', logged_at) > date_trunc('hour', received_at)) AS late_requests
FROM (SELECT DISTINCT * FROM api_requests)
GROUP BY ALL
