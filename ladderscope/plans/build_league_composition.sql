-- Official league composition per day: tier bounds, division and player counts.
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
