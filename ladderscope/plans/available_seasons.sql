-- Seasons offered by the dashboard, newest first; the newest is the default.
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
  SELECT season_bnet_id, region, league, matchup, wins::DOUBLE / NULLIF(games, 0) AS winrate, games FROM (
    SELECT season_bnet_id, region, league, matchup, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(games) AS BIGINT) AS games
    FROM mf WHERE matchup IN ('PvT','TvZ','ZvP') GROUP BY ALL
    UNION ALL
    SELECT season_bnet_id, 'ALL', league, matchup, CAST(sum(wins) AS BIGINT), CAST(sum(games) AS BIGINT)
    FROM mf WHERE matchup IN ('PvT','TvZ','ZvP') GROUP BY season_bnet_id, league, matchup)
), seasons AS (
  SELECT DISTINCT season_bnet_id FROM profile
)
SELECT season_bnet_id, row_number() OVER (ORDER BY season_bnet_id DESC) AS position,
       row_number() OVER (ORDER BY season_bnet_id DESC) = 1 AS is_default
FROM seasons
