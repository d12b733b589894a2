-- Each player's most used own team uid in the recent matches, ties to the greatest uid.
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
