-- Hourly activity counts per season by region, league and race, the hour's latest document winning.
WITH docs AS (
  SELECT source, endpoint, _file, ingest_ts, request_params, payload FROM landing_docs
  QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
)
, parsed AS (
  SELECT _file, ingest_ts AS snapshot_ts, json_transform(payload, '"MAP(VARCHAR, JSON)"') AS m
  FROM docs WHERE source = 'ladder' AND endpoint = 'activity'
), seasons AS (
  SELECT _file, snapshot_ts, unnest(map_keys(m)) AS season, unnest(map_values(m)) AS s FROM parsed
), typed AS (
  SELECT _file, snapshot_ts, TRY_CAST(season AS INTEGER) AS season_bnet_id,
         json_transform(s, '{"regionGamesPlayed":"MAP(VARCHAR, BIGINT)","leagueGamesPlayed":"MAP(VARCHAR, BIGINT)","raceGamesPlayed":"MAP(VARCHAR, BIGINT)","raceTeamCount":"MAP(VARCHAR, BIGINT)"}') AS st
  FROM seasons
), entries AS (
  SELECT _file, snapshot_ts, season_bnet_id, 'region' AS dimension,
         unnest(map_keys(st.regionGamesPlayed)) AS dimension_value, NULL::BIGINT AS team_count,
         unnest(map_values(st.regionGamesPlayed)) AS games_played
  FROM typed
  UNION ALL
  SELECT _file, snapshot_ts, season_bnet_id, 'league', unnest(map_keys(st.leagueGamesPlayed)), NULL::BIGINT,
         unnest(map_values(st.leagueGamesPlayed))
  FROM typed
  UNION ALL
  SELECT _file, snapshot_ts, season_bnet_id, 'race', unnest(map_keys(st.raceGamesPlayed)), NULL::BIGINT,
         unnest(map_values(st.raceGamesPlayed))
  FROM typed
  UNION ALL
  SELECT _file, snapshot_ts, season_bnet_id, 'race_teams', unnest(map_keys(st.raceTeamCount)),
         unnest(map_values(st.raceTeamCount)), NULL::BIGINT
  FROM typed
)
SELECT snapshot_ts, season_bnet_id, dimension, dimension_value, team_count, games_played
FROM entries
QUALIFY row_number() OVER (
  PARTITION BY date_trunc('hour', snapshot_ts), season_bnet_id, dimension, dimension_value
  ORDER BY snapshot_ts DESC, _file DESC) = 1
