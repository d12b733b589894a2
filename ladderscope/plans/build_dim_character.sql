-- One row per character: latest name and pro identity, first and last day seen.
WITH typed AS (
  SELECT team_id, CAST(ingest_ts AS DATE) AS snapshot_date, ingest_ts, _file,
         TRY_CAST(request_season AS INTEGER) AS season_bnet_id, legacy_uid, region,
         CASE WHEN league_type BETWEEN 0 AND 6 THEN
           ['BRONZE', 'SILVER', 'GOLD', 'PLATINUM', 'DIAMOND', 'MASTER', 'GRANDMASTER'][league_type + 1] END AS league,
         tier_type AS tier, division_id, rating, wins, losses,
         members[1].character_id AS character_id, members[1].character_name AS character_name,
         members[1].pro_id AS pro_id, members[1].pro_nickname AS pro_nickname,
         CASE regexp_extract(legacy_uid, '\.([1-4])$', 1)
           WHEN '1' THEN 'TERRAN' WHEN '2' THEN 'PROTOSS' WHEN '3' THEN 'ZERG' WHEN '4' THEN 'RANDOM' END AS race,
         last_played, global_rank, region_rank
  FROM team_snapshots
), daily AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (
    PARTITION BY team_id, snapshot_date
    ORDER BY ingest_ts DESC, _file DESC, last_played DESC NULLS LAST, wins DESC NULLS LAST,
             losses DESC NULLS LAST, rating DESC NULLS LAST, league DESC NULLS LAST, tier DESC NULLS LAST,
             division_id DESC NULLS LAST, global_rank DESC NULLS LAST, region_rank DESC NULLS LAST,
             season_bnet_id DESC NULLS LAST, legacy_uid DESC NULLS LAST, region DESC NULLS LAST,
             character_id DESC NULLS LAST, character_name DESC NULLS LAST, pro_id DESC NULLS LAST,
             pro_nickname DESC NULLS LAST) = 1
), ts AS (
  SELECT * EXCLUDE (_file, prev_games),
         CASE WHEN wins + losses IS NULL THEN NULL
              WHEN prev_games IS NULL OR wins + losses < prev_games THEN wins + losses
              ELSE wins + losses - prev_games END AS games_delta
  FROM (SELECT *, lag(wins + losses) OVER (PARTITION BY team_id ORDER BY snapshot_date) AS prev_games FROM daily)
)
, latest AS (
  SELECT character_id, character_name AS name, pro_id, pro_nickname FROM ts
  QUALIFY row_number() OVER (PARTITION BY character_id ORDER BY snapshot_date DESC, team_id DESC) = 1
), span AS (
  SELECT character_id, min(region) AS region, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
  FROM ts GROUP BY character_id
)
SELECT span.character_id, region, name, pro_id, pro_nickname, first_seen, last_seen
FROM span JOIN latest ON span.character_id IS NOT DISTINCT FROM latest.character_id
