WITH replies AS (
    SELECT *, row_number() OVER (PARTITION BY full_address ORDER BY called_at, call_id) AS attempt
    FROM (SELECT DISTINCT * FROM geocoder_calls WHERE full_address IS NOT NULL)
), tries AS (
    SELECT full_address, attempt, coalesce(outcome, 'empty') AS reply, latitude, longitude,
        min(attempt) FILTER (attempt = 3 OR outcome NOT IN ('empty', 'timeout', 'quota'))
            OVER (PARTITION BY full_address) AS attempts
    FROM (SELECT DISTINCT full_address, unnest([1, 2, 3]) AS attempt FROM replies)
    LEFT JOIN replies USING (full_address, attempt)
)
SELECT full_address, attempts::INT AS attempts, arg_max(reply, attempt) AS last_outcome,
    sum(CASE WHEN reply = 'quota' THEN 60 WHEN reply = 'timeout' AND attempt < 3 THEN 1 ELSE 0 END)::INT
        AS waited_seconds,
    max(latitude) FILTER (reply = 'ok') AS latitude, max(longitude) FILTER (reply = 'ok') AS longitude
FROM tries
WHERE attempt <= attempts
GROUP BY ALL
