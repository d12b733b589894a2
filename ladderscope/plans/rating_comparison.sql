-- Daily rating series of each player's kept opponents and of the player, each with two or more points.
WITH opponents AS (
  WITH h2h AS (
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
    , newest AS (
      SELECT * FROM pairs
      QUALIFY row_number() OVER (PARTITION BY player_id, opp_uid ORDER BY match_date DESC, match_id DESC) = 1
    ), per_uid AS (
      SELECT player_id, opp_uid, count(*) AS faced,
             count(*) FILTER (WHERE my_decision = 'WIN') AS wins,
             count(*) FILTER (WHERE my_decision = 'LOSS') AS losses,
             max(match_date) AS last_date
      FROM pairs GROUP BY player_id, opp_uid
    ), joined AS (
      SELECT p.player_id, p.opp_uid AS uid, n.opp_race AS race,
             CASE WHEN split_part(n.opp_name, '#', 1) IS NULL OR split_part(n.opp_name, '#', 1) = '' THEN '?'
                  ELSE split_part(n.opp_name, '#', 1) END AS name,
             coalesce(n.opp_battle_tag, '') AS btag, n.opp_character_id AS character_id,
             n.opp_pro_nickname AS pro, n.opp_rating AS rating, p.faced, p.wins, p.losses, p.last_date,
             n.match_id AS newest_match_id
      FROM per_uid AS p JOIN newest AS n ON n.player_id = p.player_id AND n.opp_uid = p.opp_uid
    )
    SELECT player_id, uid, race, name, btag, character_id, pro, rating, faced, wins, losses, last_date
    FROM joined
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY last_date DESC, newest_match_id DESC) <= 30
  ), change AS (
    WITH latest AS (
      SELECT * FROM rating_histories
      QUALIFY row_number() OVER (PARTITION BY legacy_uid ORDER BY ingest_ts DESC, _file DESC) = 1
    ), points AS (
      SELECT legacy_uid AS uid, unnest(timestamps) AS t, unnest(generate_series(1, len(timestamps))) AS pos, ratings
      FROM latest
    ), kept AS (
      SELECT uid, t, pos, ratings[pos] AS rating, CAST(to_timestamp(t) AS DATE) AS day
      FROM points WHERE t >= epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00') - 30 * 86400
    ), daily AS (
      SELECT uid, day, to_timestamp(t) AS ts, rating FROM kept
      QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY t DESC, pos DESC) = 1
    )
    SELECT uid, count(*) AS points, arg_max_null(rating, day) AS last_rating,
           CASE WHEN count(*) >= 2 THEN arg_max_null(rating, day) - arg_min_null(rating, day) END AS delta
    FROM daily GROUP BY uid
  ), opponent_table AS (
    SELECT h2h.player_id, h2h.uid,
           row_number() OVER (PARTITION BY h2h.player_id ORDER BY h2h.faced DESC, h2h.last_date DESC, h2h.uid ASC) AS position,
           h2h.race, h2h.name, h2h.btag, h2h.character_id, h2h.pro, h2h.faced, h2h.wins, h2h.losses, h2h.last_date,
           change.delta, coalesce(change.last_rating, h2h.rating) AS mmr, 1000 * h2h.wins - h2h.losses AS wl
    FROM h2h LEFT JOIN change ON change.uid = h2h.uid
  )
  SELECT * FROM opponent_table
), trend AS (
  WITH main AS (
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
    , uids AS (
      SELECT player_id, list_filter(participants, lambda p: p.character_id = player_id)[1].team.legacy_uid AS uid
      FROM recent
    ), counts AS (
      SELECT player_id, uid, count(*) AS matches FROM uids WHERE uid IS NOT NULL GROUP BY player_id, uid
    )
    SELECT player_id, uid AS main_uid, matches FROM counts
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY matches DESC, uid DESC) = 1
  ), change AS (
    WITH latest AS (
      SELECT * FROM rating_histories
      QUALIFY row_number() OVER (PARTITION BY legacy_uid ORDER BY ingest_ts DESC, _file DESC) = 1
    ), points AS (
      SELECT legacy_uid AS uid, unnest(timestamps) AS t, unnest(generate_series(1, len(timestamps))) AS pos, ratings
      FROM latest
    ), kept AS (
      SELECT uid, t, pos, ratings[pos] AS rating, CAST(to_timestamp(t) AS DATE) AS day
      FROM points WHERE t >= epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00') - 30 * 86400
    ), daily AS (
      SELECT uid, day, to_timestamp(t) AS ts, rating FROM kept
      QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY t DESC, pos DESC) = 1
    )
    SELECT uid, count(*) AS points, arg_max_null(rating, day) AS last_rating,
           CASE WHEN count(*) >= 2 THEN arg_max_null(rating, day) - arg_min_null(rating, day) END AS delta
    FROM daily GROUP BY uid
  ), names AS (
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
    SELECT player_id,
           list_filter(list_filter(participants, lambda p: p.character_id = player_id)[1].team.members,
                       lambda m: m.character_id = player_id)[1].name AS own_name
    FROM recent
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_date DESC, match_id DESC) = 1
  )
  SELECT main.player_id, main.main_uid,
         CASE WHEN split_part(names.own_name, '#', 1) IS NULL OR split_part(names.own_name, '#', 1) = '' THEN '?'
              ELSE split_part(names.own_name, '#', 1) END AS name,
         coalesce(change.points, 0) AS points, change.delta
  FROM main LEFT JOIN names ON names.player_id = main.player_id
  LEFT JOIN change ON change.uid = main.main_uid
), daily AS (
  WITH latest AS (
    SELECT * FROM rating_histories
    QUALIFY row_number() OVER (PARTITION BY legacy_uid ORDER BY ingest_ts DESC, _file DESC) = 1
  ), points AS (
    SELECT legacy_uid AS uid, unnest(timestamps) AS t, unnest(generate_series(1, len(timestamps))) AS pos, ratings
    FROM latest
  ), kept AS (
    SELECT uid, t, pos, ratings[pos] AS rating, CAST(to_timestamp(t) AS DATE) AS day
    FROM points WHERE t >= epoch(TIMESTAMPTZ '2026-06-01 00:00:00+00') - 30 * 86400
  ), daily AS (
    SELECT uid, day, to_timestamp(t) AS ts, rating FROM kept
    QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY t DESC, pos DESC) = 1
  )
  SELECT * FROM daily
), counts AS (
  SELECT uid, count(*) AS n FROM daily GROUP BY uid
), series AS (
  SELECT o.player_id, o.uid, false AS is_self
  FROM opponents AS o JOIN counts AS c ON c.uid = o.uid WHERE c.n >= 2
  UNION ALL
  SELECT t.player_id, t.main_uid, true
  FROM trend AS t JOIN counts AS c ON c.uid = t.main_uid WHERE c.n >= 2
)
SELECT s.player_id, s.uid, s.is_self, d.day, d.ts, d.rating
FROM series AS s JOIN daily AS d ON d.uid = s.uid
