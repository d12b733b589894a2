-- Own and opposing side of each recent two-participant match with a known opposing race.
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
, sides AS (
  SELECT player_id, match_id, match_date,
         list_filter(participants, lambda p: p.character_id = player_id)[1] AS mine,
         list_filter(participants, lambda p: p.character_id <> player_id)[1] AS theirs
  FROM recent WHERE len(participants) = 2
), pairs AS (
  SELECT player_id, match_id, match_date, mine.decision AS my_decision, mine.team.legacy_uid AS my_uid,
         theirs.team.legacy_uid AS opp_uid,
         CASE right(theirs.team.legacy_uid, 1)
           WHEN '1' THEN 'TERRAN' WHEN '2' THEN 'PROTOSS' WHEN '3' THEN 'ZERG' WHEN '4' THEN 'RANDOM' END AS opp_race,
         theirs.team.rating AS opp_rating,
         theirs.team.members[1].character_id AS opp_character_id,
         theirs.team.members[1].name AS opp_name,
         theirs.team.members[1].battle_tag AS opp_battle_tag,
         theirs.team.members[1].pro_nickname AS opp_pro_nickname
  FROM sides
  WHERE mine IS NOT NULL AND theirs IS NOT NULL AND theirs.team IS NOT NULL
    AND coalesce(regexp_matches(theirs.team.legacy_uid, '\.[1-4]$'), false)
)
SELECT * FROM pairs
