-- Hourly rating bounds per season, region, league and tier, the hour's latest document winning.
WITH docs AS (
  SELECT source, endpoint, _file, ingest_ts, request_params, payload FROM landing_docs
  QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
)
, parsed AS (
  SELECT _file, ingest_ts AS snapshot_ts, TRY_CAST(request_params['season'] AS INTEGER) AS season_bnet_id,
         json_transform(payload, '"MAP(VARCHAR, MAP(VARCHAR, MAP(VARCHAR, INTEGER[])))"') AS m
  FROM docs WHERE source = 'ladder' AND endpoint = 'tier-thresholds'
), regions AS (
  SELECT _file, snapshot_ts, season_bnet_id, unnest(map_keys(m)) AS region, unnest(map_values(m)) AS leagues
  FROM parsed
), leagues AS (
  SELECT _file, snapshot_ts, season_bnet_id, region,
         unnest(map_keys(leagues)) AS league_code, unnest(map_values(leagues)) AS tiers
  FROM regions
), tiers AS (
  SELECT _file, snapshot_ts, season_bnet_id, region, league_code,
         unnest(map_keys(tiers)) AS tier_code, unnest(map_values(tiers)) AS bounds
  FROM leagues
)
SELECT snapshot_ts, season_bnet_id, region, league_code, tier_code,
       CASE WHEN TRY_CAST(league_code AS INTEGER) BETWEEN 0 AND 6 THEN
         ['BRONZE', 'SILVER', 'GOLD', 'PLATINUM', 'DIAMOND', 'MASTER', 'GRANDMASTER'][TRY_CAST(league_code AS INTEGER) + 1] END AS league,
       TRY_CAST(tier_code AS INTEGER) AS tier, bounds[1] AS mmr_min, bounds[2] AS mmr_max
FROM tiers
QUALIFY row_number() OVER (
  PARTITION BY date_trunc('hour', snapshot_ts), season_bnet_id, region, league_code, tier_code
  ORDER BY snapshot_ts DESC, _file DESC) = 1
