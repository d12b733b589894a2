-- Faults per landing file; a record with several faults counts under each.
WITH films AS (
    SELECT _file, specs, unnest(films) AS film FROM balance_reports
),
specs AS (
    SELECT _file, unnest(specs) AS spec FROM balance_reports
),
known AS (
    SELECT f._file, film.film_id AS film_id, count(spec) AS specs_found,
           count(*) FILTER (spec IS NOT NULL AND NOT (
               coalesce(upper(spec.race) IN ('TERRAN', 'PROTOSS', 'ZERG', 'RANDOM', '1', '2', '3', '4'), false)
               AND coalesce(upper(spec.versus_race) IN ('TERRAN', 'PROTOSS', 'ZERG', 'RANDOM', '1', '2', '3', '4'), false))) AS raceless
    FROM films f LEFT JOIN specs s ON f._file = s._file AND film.spec_id = spec.spec_id
    GROUP BY ALL
),
faults AS (
    SELECT 'balance_reports' AS table_name, f._file,
           CASE WHEN k.film_id IS NULL THEN ['unknown_film']
                WHEN specs_found = 0 THEN ['unknown_spec']
                WHEN raceless > 0 THEN ['unknown_race'] ELSE [] END AS reasons
    FROM (SELECT _file, unnest(frames) AS frame FROM balance_reports) f
    LEFT JOIN known k ON k._file = f._file AND k.film_id = frame.film_id
    UNION ALL
    SELECT 'team_snapshots', _file,
           [CASE WHEN league_type IS NULL OR league_type NOT BETWEEN 0 AND 6 THEN 'unknown_league' END,
            CASE WHEN NOT regexp_matches(legacy_uid, '\.[1-4]$') THEN 'unknown_race' END,
            CASE WHEN coalesce(len(members), 0) = 0 THEN 'no_member' END,
            CASE WHEN wins IS NULL OR losses IS NULL THEN 'no_counts' END]
    FROM team_snapshots
    UNION ALL
    SELECT 'character_matches', _file, [CASE WHEN match_type = '_1V1' AND len(participants) <> 2 THEN 'missing_side' END]
    FROM character_matches
    UNION ALL
    SELECT 'rating_histories', _file, [CASE WHEN len(timestamps) <> len(ratings) THEN 'unequal_lengths' END]
    FROM rating_histories
    UNION ALL
    SELECT 'pro_matches', _file,
           [CASE WHEN sca IS NULL OR scb IS NULL THEN 'no_score' END,
            CASE WHEN period IS NULL OR NOT regexp_matches(period, '[0-9]/?$') THEN 'no_period' END]
    FROM pro_matches
)
SELECT table_name, _file, reason, count(*) AS records
FROM (SELECT table_name, _file, unnest(reasons) AS reason FROM faults)
WHERE reason IS NOT NULL
GROUP BY ALL
