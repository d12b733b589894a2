-- Season-over-season change of each matchup win rate, its significance and the season's patches.
WITH profile AS (
  WITH bf AS (
  WITH r AS (
    SELECT _file, ingest_ts,
           TRY_CAST(request_params['season'] AS INTEGER) AS season_bnet_id,
           request_params['region'] AS region, request_params['league'] AS league, request_params['tier'] AS tier,
           frames, films, specs, maps
    FROM balance_reports
  ), fr AS (
    SELECT _file, ingest_ts, season_bnet_id, region, league, tier, unnest(frames, recursive := true) FROM r
  ), fi AS (
    SELECT _file, f.film_id, f.map_id, f.spec_id FROM (
      SELECT _file, unnest(films) AS f, generate_subscripts(films, 1) AS pos FROM r)
    QUALIFY row_number() OVER (PARTITION BY _file, f.film_id ORDER BY pos) = 1
  ), sp AS (
    SELECT _file, s.spec_id, s.race, s.versus_race, s.frame_duration FROM (
      SELECT _file, unnest(specs) AS s, generate_subscripts(specs, 1) AS pos FROM r)
    QUALIFY row_number() OVER (PARTITION BY _file, s.spec_id ORDER BY pos) = 1
  ), mp AS (
    SELECT _file, m.map_id, m.name AS map_name FROM (
      SELECT _file, unnest(maps) AS m, generate_subscripts(maps, 1) AS pos FROM r)
    QUALIFY row_number() OVER (PARTITION BY _file, m.map_id ORDER BY pos) = 1
  ), resolved AS (
    SELECT fr.season_bnet_id, fr.region, fr.league, fr.tier, fi.map_id, mp.map_name,
      CASE WHEN upper(sp.race) IN ('TERRAN','PROTOSS','ZERG','RANDOM') THEN upper(sp.race)
           WHEN sp.race IN ('1','2','3','4') THEN ['TERRAN','PROTOSS','ZERG','RANDOM'][CAST(sp.race AS INTEGER)] END AS race,
      CASE WHEN upper(sp.versus_race) IN ('TERRAN','PROTOSS','ZERG','RANDOM') THEN upper(sp.versus_race)
           WHEN sp.versus_race IN ('1','2','3','4') THEN ['TERRAN','PROTOSS','ZERG','RANDOM'][CAST(sp.versus_race AS INTEGER)] END AS versus_race,
      sp.frame_duration, fr.number AS frame_number, fr.wins, fr.games, fr.ingest_ts, fr._file
    FROM fr
    JOIN fi ON fi._file = fr._file AND fi.film_id = fr.film_id
    JOIN sp ON sp._file = fi._file AND sp.spec_id = fi.spec_id
    LEFT JOIN mp ON mp._file = fi._file AND mp.map_id = fi.map_id
  )
  SELECT season_bnet_id, region, league, tier, map_id, map_name, race, versus_race, frame_duration, frame_number,
         wins, games
  FROM resolved
  QUALIFY row_number() OVER (
    PARTITION BY season_bnet_id, region, league, tier, map_id, race, versus_race, frame_number
    ORDER BY ingest_ts DESC, _file DESC, games DESC, wins DESC) = 1
  ), mf AS (
    SELECT season_bnet_id, region, league, tier, map_id, map_name, race, versus_race, frame_number, wins, games,
           left(race, 1) || 'v' || left(versus_race, 1) AS matchup
    FROM bf WHERE race IS NOT NULL AND versus_race IS NOT NULL AND race <> versus_race
  )
  SELECT season_bnet_id, region, league, matchup, wins, games, wins::DOUBLE / NULLIF(games, 0) AS winrate,
         CASE WHEN games > 0 THEN (wins::DOUBLE / games + 1.92 / games - 1.96 * sqrt((wins::DOUBLE / games) * (1 - wins::DOUBLE / games) / games + 0.96 / (games::DOUBLE * games))) / (1 + 3.84 / games) END AS ci_low, CASE WHEN games > 0 THEN (wins::DOUBLE / games + 1.92 / games + 1.96 * sqrt((wins::DOUBLE / games) * (1 - wins::DOUBLE / games) / games + 0.96 / (games::DOUBLE * games))) / (1 + 3.84 / games) END AS ci_high
  FROM (SELECT season_bnet_id, region, league, matchup, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(games) AS BIGINT) AS games
        FROM mf GROUP BY ALL)
), seasons AS (
  WITH docs AS (
    SELECT source, endpoint, _file, ingest_ts, payload FROM landing_docs
    QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
  )
  , parsed AS (
    SELECT _file, ingest_ts,
           json_transform(payload, '[{"battlenetId":"INTEGER","region":"VARCHAR","id":"INTEGER","number":"INTEGER","year":"INTEGER","start":"VARCHAR","end":"VARCHAR"}]') AS arr
    FROM docs WHERE source = 'ladder' AND endpoint = 'seasons'
  ), el AS (
    SELECT _file, ingest_ts, unnest(arr) AS e, unnest(generate_series(1, len(arr))) AS pos FROM parsed
  )
  SELECT e.battlenetId AS season_bnet_id, e.region AS region, e.id AS ladder_season_id, e.number AS season_number,
         e.year AS season_year, TRY_CAST(e.start AS TIMESTAMPTZ) AS start_ts, TRY_CAST(e.end AS TIMESTAMPTZ) AS end_ts
  FROM el
  QUALIFY row_number() OVER (PARTITION BY season_bnet_id, region ORDER BY ingest_ts DESC, _file DESC, pos DESC) = 1
), releases AS (
  WITH docs AS (
    SELECT source, endpoint, _file, ingest_ts, payload FROM landing_docs
    QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
  )
  , parsed AS (
    SELECT _file, ingest_ts,
           json_transform(payload, '[{"patch":{"id":"BIGINT","build":"BIGINT","version":"VARCHAR","versus":"BOOLEAN"},"releases":{"US":"VARCHAR","EU":"VARCHAR","KR":"VARCHAR"}}]') AS arr
    FROM docs WHERE source = 'ladder' AND endpoint = 'patches'
  ), el AS (
    SELECT _file, ingest_ts, unnest(arr) AS e, unnest(generate_series(1, len(arr))) AS pos FROM parsed
  ), dim_patch AS (
    SELECT e.patch.id AS patch_id, e.patch.build AS build, e.patch.version AS version, e.patch.versus AS is_versus,
           TRY_CAST(e.releases.US AS TIMESTAMPTZ) AS release_us, TRY_CAST(e.releases.EU AS TIMESTAMPTZ) AS release_eu,
           TRY_CAST(e.releases.KR AS TIMESTAMPTZ) AS release_kr
    FROM el
    QUALIFY row_number() OVER (PARTITION BY patch_id ORDER BY ingest_ts DESC, _file DESC, pos DESC) = 1
  )
  SELECT patch_id, region, version, release_ts FROM (
    SELECT patch_id, 'US' AS region, version, release_us AS release_ts FROM dim_patch WHERE is_versus
    UNION ALL SELECT patch_id, 'EU', version, release_eu FROM dim_patch WHERE is_versus
    UNION ALL SELECT patch_id, 'KR', version, release_kr FROM dim_patch WHERE is_versus)
  WHERE release_ts IS NOT NULL
), pairs AS (
  SELECT cur.season_bnet_id, cur.region, cur.league, cur.matchup,
         prev.winrate AS winrate_prev, prev.games AS games_prev, prev.wins AS wins_prev,
         cur.winrate AS winrate_cur, cur.games AS games_cur, cur.wins AS wins_cur
  FROM profile AS cur JOIN profile AS prev
    ON prev.season_bnet_id = cur.season_bnet_id - 1 AND prev.region = cur.region
   AND prev.league = cur.league AND prev.matchup = cur.matchup
), listed AS (
  SELECT s.season_bnet_id, s.region,
         string_agg(r.version, ', ' ORDER BY r.release_ts, r.version) AS patches_in_season
  FROM seasons AS s JOIN releases AS r
    ON r.region = s.region AND r.release_ts >= s.start_ts AND r.release_ts < s.end_ts
  GROUP BY s.season_bnet_id, s.region
)
SELECT pairs.season_bnet_id, pairs.region, league, matchup, winrate_prev, games_prev, winrate_cur, games_cur,
       winrate_cur - winrate_prev AS winrate_delta,
       CASE WHEN games_prev > 0 AND games_cur > 0 THEN
         abs(wins_cur::DOUBLE / games_cur - wins_prev::DOUBLE / games_prev)
           > 1.96 * sqrt(((wins_prev + wins_cur)::DOUBLE / (games_prev + games_cur))
                         * (1 - (wins_prev + wins_cur)::DOUBLE / (games_prev + games_cur))
                         * (1.0 / games_prev + 1.0 / games_cur)) END AS delta_significant,
       listed.patches_in_season
FROM pairs LEFT JOIN listed
  ON listed.season_bnet_id = pairs.season_bnet_id AND listed.region = pairs.region
