-- Each player's last 100 one-versus-one matches, newest first.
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
SELECT * FROM recent
