-- Daily player-base counts per season, the day's latest document winning.
WITH docs AS (
  SELECT source, endpoint, _file, ingest_ts, payload FROM landing_docs
  QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
)
, parsed AS (
  SELECT _file, ingest_ts,
         json_transform(payload, '[{"season":"INTEGER","playerBase":"BIGINT","playerCount":"BIGINT","lowActivityPlayerCount":"BIGINT","mediumActivityPlayerCount":"BIGINT","highActivityPlayerCount":"BIGINT"}]') AS arr
  FROM docs WHERE source = 'ladder' AND endpoint = 'player-base'
), el AS (
  SELECT _file, ingest_ts, unnest(arr) AS e, unnest(generate_series(1, len(arr))) AS pos FROM parsed
)
SELECT CAST(ingest_ts AS DATE) AS snapshot_date, e.season AS season_bnet_id, e.playerBase AS player_base,
       e.playerCount AS player_count, e.lowActivityPlayerCount AS low_activity_cnt,
       e.mediumActivityPlayerCount AS medium_activity_cnt, e.highActivityPlayerCount AS high_activity_cnt
FROM el
QUALIFY row_number() OVER (
  PARTITION BY CAST(ingest_ts AS DATE), e.season ORDER BY ingest_ts DESC, _file DESC, pos DESC) = 1
