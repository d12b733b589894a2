-- Daily one-versus-one match counts and win rates of each player over the whole fetched history.
WITH latest AS (
  SELECT * FROM character_matches
  QUALIFY row_number() OVER (PARTITION BY requested_character_id, match_id ORDER BY ingest_ts DESC, _file DESC) = 1
), own AS (
  SELECT requested_character_id AS player_id, CAST(match_date AS DATE) AS day,
         list_filter(participants, lambda p: p.character_id = requested_character_id)[1].decision AS my_decision
  FROM latest WHERE match_type = '_1V1'
), counts AS (
  SELECT player_id, day, count(*) AS matches,
         count(*) FILTER (WHERE my_decision = 'WIN') AS wins,
         count(*) FILTER (WHERE my_decision = 'LOSS') AS losses,
         count(*) FILTER (WHERE my_decision = 'TIE') AS ties
  FROM own GROUP BY player_id, day
)
SELECT *, CASE WHEN wins + losses > 0 THEN wins::DOUBLE / (wins + losses) END AS winrate FROM counts
