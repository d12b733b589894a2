-- Match history: latest fetch per player and match, flattened to the player's own side.
WITH latest AS (
  SELECT * FROM character_matches
  QUALIFY row_number() OVER (PARTITION BY requested_character_id, match_id ORDER BY ingest_ts DESC, _file DESC) = 1
), own AS (
  SELECT *, list_filter(participants, lambda p: p.character_id = requested_character_id)[1] AS me FROM latest
)
SELECT requested_character_id AS player_id, match_id, match_type, match_date, map_id, duration_sec,
       len(participants) AS participants_count, me.decision AS my_decision, me.team.legacy_uid AS my_uid
FROM own
