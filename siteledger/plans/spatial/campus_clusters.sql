-- uses: site_distances
WITH RECURSIVE active AS (
    SELECT source_row, education_sector FROM mapped_sites WHERE is_active
), links AS MATERIALIZED (
    FROM site_distances
    WHERE metres <= 50 AND site IN (SELECT source_row FROM active) AND neighbour IN (SELECT source_row FROM active)
), reached (origin, member) AS (
    SELECT source_row, source_row FROM active
    UNION SELECT origin, neighbour FROM reached JOIN links ON site = member
)
SELECT origin AS source_row, min(member) AS campus_id, count(*) AS locations,
    count(DISTINCT education_sector)::INT AS sector_count
FROM reached JOIN active ON active.source_row = member
GROUP BY origin
