WITH refused AS (
    SELECT *, coalesce(called_at > lag(called_at) OVER (ORDER BY called_at) + INTERVAL 300 SECONDS, true) AS starts
    FROM (SELECT DISTINCT * FROM geocoder_calls WHERE outcome = 'quota')
)
SELECT min(called_at) AS first_call, max(called_at) AS last_call, count(*) AS calls,
    count(DISTINCT full_address) AS addresses
FROM (SELECT *, count(*) FILTER (starts) OVER (ORDER BY called_at) AS outage FROM refused)
GROUP BY outage
