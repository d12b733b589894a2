-- Every slot a feed should have filled, from its first file to the end of May 2026, that has no file.
WITH paths AS (
    SELECT _file FROM landing_docs UNION SELECT _file FROM balance_reports UNION SELECT _file FROM team_snapshots
    UNION SELECT _file FROM character_matches UNION SELECT _file FROM rating_histories
    UNION SELECT _file FROM pro_matches UNION SELECT _file FROM pro_ratings
),
named AS (
    SELECT regexp_extract(_file, 'source=([^/]+)/', 1) AS source,
           regexp_extract(_file, 'endpoint=([^/]+)/', 1) AS endpoint,
           regexp_extract(_file, 'dt=([^/]+)/', 1) AS dt,
           regexp_extract(_file, 'hh=([^/]+)/', 1) AS hh
    FROM paths
),
filled AS (
    SELECT DISTINCT source, endpoint, endpoint IN ('activity', 'tier-thresholds') AS hourly,
           try_strptime(dt || ' ' || CASE WHEN endpoint IN ('activity', 'tier-thresholds') THEN hh ELSE '00' END, '%Y-%m-%d %H') AS slot
    FROM named
    WHERE source <> '' AND endpoint <> ''
),
feeds AS (
    SELECT source, endpoint, hourly, min(slot) AS first_slot
    FROM filled
    WHERE slot < TIMESTAMP '2026-06-01'
    GROUP BY ALL
),
slots AS (
    SELECT source, endpoint, hourly,
           unnest(generate_series(first_slot, TIMESTAMP '2026-05-31 23:00', CASE WHEN hourly THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END)) AS slot
    FROM feeds
),
missing AS (
    SELECT s.*, (SELECT min(f.slot) FROM filled f WHERE f.source = s.source AND f.endpoint = s.endpoint AND f.slot > s.slot) AS next_slot
    FROM slots s ANTI JOIN filled USING (source, endpoint, slot)
)
SELECT source, endpoint, min(slot) AS gap_start,
       coalesce(CASE WHEN next_slot < TIMESTAMP '2026-06-01' THEN next_slot END, TIMESTAMP '2026-06-01') AS gap_end, count(*) AS missing
FROM missing
GROUP BY source, endpoint, next_slot
