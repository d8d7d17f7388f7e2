SELECT date_trunc('hour', called_at) AS hour_start, sector, count(*) AS calls,
    count(*) FILTER (outcome = 'ok') AS n_ok,
    count(*) FILTER (outcome = 'empty') AS n_empty,
    count(*) FILTER (outcome = 'timeout') AS n_timeout,
    count(*) FILTER (outcome = 'quota') AS n_quota,
    count(*) FILTER (outcome NOT IN ('ok', 'empty', 'timeout', 'quota')) AS n_other,
    avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM geocoder_calls)
GROUP BY ALL
