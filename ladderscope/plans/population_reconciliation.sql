-- Collected ladder teams against official league member counts per day, season, region and league.
WITH snapshots AS (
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
  SELECT * FROM ts
), composition AS (
  WITH docs AS (
    SELECT source, endpoint, _file, ingest_ts, request_params, payload FROM landing_docs
    QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
  )
  , parsed AS (
    SELECT _file, ingest_ts, CAST(ingest_ts AS DATE) AS snapshot_date, request_params['region'] AS region,
           TRY_CAST(request_params['seasonId'] AS INTEGER) AS season_id,
           TRY_CAST(request_params['leagueId'] AS INTEGER) AS league_id,
           json_transform(payload, '{"tier":[{"id":"INTEGER","min_rating":"INTEGER","max_rating":"INTEGER","division":[{"member_count":"INTEGER"}]}]}').tier AS tiers
    FROM docs WHERE source = 'official' AND endpoint = 'league'
  ), el AS (
    SELECT _file, ingest_ts, snapshot_date, region, season_id, league_id,
           unnest(tiers) AS t, unnest(generate_series(1, len(tiers))) AS pos
    FROM parsed
  ), tier_rows AS (
    SELECT snapshot_date, region, season_id, league_id, t.id AS tier, t.min_rating AS mmr_min, t.max_rating AS mmr_max,
           CASE WHEN t.division IS NOT NULL THEN len(t.division) END AS division_count,
           CASE WHEN t.division IS NOT NULL THEN
             coalesce(list_sum(list_transform(t.division, lambda d: coalesce(d.member_count, 0))), 0) END AS player_count,
           ingest_ts, _file, pos
    FROM el
  )
  SELECT snapshot_date, region, season_id, league_id, tier, mmr_min, mmr_max, division_count, player_count
  FROM tier_rows
  QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, region, season_id, league_id, tier ORDER BY ingest_ts DESC, _file DESC, pos DESC) = 1
), collected AS (
  SELECT snapshot_date, season_bnet_id, region, league, count(DISTINCT team_id) AS collected_teams
  FROM snapshots GROUP BY snapshot_date, season_bnet_id, region, league
), official AS (
  SELECT snapshot_date, season_id AS season_bnet_id, upper(region) AS region,
         CASE WHEN league_id BETWEEN 0 AND 6 THEN
           ['BRONZE', 'SILVER', 'GOLD', 'PLATINUM', 'DIAMOND', 'MASTER', 'GRANDMASTER'][league_id + 1] END AS league,
         sum(player_count) AS official_players
  FROM composition GROUP BY ALL
)
SELECT c.snapshot_date, c.season_bnet_id, c.region, c.league, c.collected_teams, o.official_players,
       CASE WHEN o.official_players <> 0 THEN (c.collected_teams - o.official_players)::DOUBLE / o.official_players END AS relative_gap,
       CASE WHEN o.official_players <> 0 THEN abs((c.collected_teams - o.official_players)::DOUBLE / o.official_players) <= 0.05 END AS within_tolerance
FROM collected AS c JOIN official AS o
  ON o.snapshot_date = c.snapshot_date AND o.season_bnet_id = c.season_bnet_id
 AND o.region = c.region AND o.league = c.league
