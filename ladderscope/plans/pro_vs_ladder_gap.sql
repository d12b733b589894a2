-- Professional win rate per season and matchup against the best regional ladder rate of the top leagues.
WITH seasons AS (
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
), sides AS (
  WITH latest AS (
    SELECT * FROM pro_matches
    QUALIFY row_number() OVER (
      PARTITION BY match_id ORDER BY ingest_ts DESC, _file DESC, sca DESC NULLS LAST) = 1
  ), sides AS (
    SELECT match_id, pla_id AS player_id, match_date, period AS period_uri, plb_id AS opponent_id,
           upper(rca) AS race, upper(rcb) AS versus_race, sca AS score, scb AS opponent_score, offline
    FROM latest
    UNION ALL
    SELECT match_id, plb_id, match_date, period, pla_id, upper(rcb), upper(rca), scb, sca, offline
    FROM latest
  ), pm AS (
    SELECT *, TRY_CAST(regexp_extract(period_uri, '(\d+)/?$', 1) AS INTEGER) AS period_id,
           score > opponent_score AS is_win
    FROM sides
    WHERE race IN ('T', 'P', 'Z') AND versus_race IN ('T', 'P', 'Z')
  )
  SELECT * FROM pm
), profile AS (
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
), eu AS (
  SELECT season_bnet_id, CAST(start_ts AS DATE) AS first_day, CAST(end_ts AS DATE) AS end_day
  FROM seasons WHERE region = 'EU'
), pro AS (
  SELECT eu.season_bnet_id, s.race || 'v' || s.versus_race AS matchup,
         count(*) AS pro_games, count(*) FILTER (WHERE s.is_win) AS pro_wins
  FROM sides AS s JOIN eu ON s.match_date >= eu.first_day AND s.match_date < eu.end_day
  WHERE s.race <> s.versus_race
  GROUP BY eu.season_bnet_id, matchup
), ladder AS (
  SELECT season_bnet_id, matchup,
         max(winrate) FILTER (WHERE league = 'GRANDMASTER') AS gm_winrate,
         max(winrate) FILTER (WHERE league = 'MASTER') AS masters_winrate,
         max(winrate) FILTER (WHERE league = 'DIAMOND') AS diamond_winrate
  FROM profile GROUP BY season_bnet_id, matchup
)
SELECT pro.season_bnet_id, pro.matchup, pro_wins::DOUBLE / pro_games AS pro_winrate, pro_games,
       gm_winrate, masters_winrate, diamond_winrate,
       pro_wins::DOUBLE / pro_games - diamond_winrate AS pro_diamond_gap
FROM pro JOIN ladder ON ladder.season_bnet_id = pro.season_bnet_id AND ladder.matchup = pro.matchup
