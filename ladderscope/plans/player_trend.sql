-- Each player's main team, display name from the newest recent match, and own rating change.
WITH main AS (
  WITH latest AS (
    SELECT * FROM character_matches
    QUALIFY row_number() OVER (PARTITION BY requested_character_id, match_id ORDER BY ingest_ts DESC, _file DESC) = 1
  ), ranked AS (
    SELECT requested_character_id AS player_id, match_id, match_date, participants,
           row_number() OVER (PARTITION BY requested_character_id ORDER BY match_date DESC, match_id DESC) AS recency
    FROM latest WHERE match_type = '_1V1'
  ), recent AS (
    SELECT player_id, match_id, recency, match_date, participants FROM ranked WHERE recency <= 100
  )
  , uids AS (
    SELECT player_id, list_filter(participants, lambda p: p.character_id = player_id)[1].team.legacy_uid AS uid
    FROM recent
  ), counts AS (
    SELECT player_id, uid, count(*) AS matches FROM uids WHERE uid IS NOT NULL GROUP BY player_id, uid
  )
  SELECT player_id, uid AS main_uid, matches FROM counts
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY matches DESC, uid DESC) = 1
), change AS (
  WITH latest AS (
    SELECT * FROM rating_histories
    QUALIFY row_number() OVER (PARTITION BY legacy_uid ORDER BY ingest_ts DESC, _file DESC) = 1
  ), points AS (
    SELECT legacy_uid AS uid, unnest(timestamps) AS t, unnest(generate_series(1, len(timestamps))) AS pos, ratings
    FROM latest
  ), kept AS (
    SELECT uid, t, pos, ratings[pos] AS rating, CAST(to_timestamp(t) AS DATE) AS day
    FROM points WHERE t >= epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00') - 30 * 86400
  ), daily AS (
    SELECT uid, day, to_timestamp(t) AS ts, rating FROM kept
    QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY t DESC, pos DESC) = 1
  )
  SELECT uid, count(*) AS points, arg_max_null(rating, day) AS last_rating,
         CASE WHEN count(*) >= 2 THEN arg_max_null(rating, day) - arg_min_null(rating, day) END AS delta
  FROM daily GROUP BY uid
), names AS (
  WITH latest AS (
    SELECT * FROM character_matches
    QUALIFY row_number() OVER (PARTITION BY requested_character_id, match_id ORDER BY ingest_ts DESC, _file DESC) = 1
  ), ranked AS (
    SELECT requested_character_id AS player_id, match_id, match_date, participants,
           row_number() OVER (PARTITION BY requested_character_id ORDER BY match_date DESC, match_id DESC) AS recency
    FROM latest WHERE match_type = '_1V1'
  ), recent AS (
    SELECT player_id, match_id, recency, match_date, participants FROM ranked WHERE recency <= 100
  )
  SELECT player_id,
         list_filter(list_filter(participants, lambda p: p.character_id = player_id)[1].team.members,
                     lambda m: m.character_id = player_id)[1].name AS own_name
  FROM recent
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_date DESC, match_id DESC) = 1
)
SELECT main.player_id, main.main_uid,
       CASE WHEN split_part(names.own_name, '#', 1) IS NULL OR split_part(names.own_name, '#', 1) = '' THEN '?'
            ELSE split_part(names.own_name, '#', 1) END AS name,
       coalesce(change.points, 0) AS points, change.delta
FROM main LEFT JOIN names ON names.player_id = main.player_id
LEFT JOIN change ON change.uid = main.main_uid
