-- Professional ratings: latest row per rating period and player.
WITH typed AS (
  SELECT TRY_CAST(request_period AS INTEGER) AS period_id, player_id, player_tag, upper(race) AS race,
         rating, rating_vt, rating_vz, rating_vp, decay, ingest_ts, _file
  FROM pro_ratings
), pr AS (
  SELECT period_id, player_id, player_tag, race, rating, rating_vt, rating_vz, rating_vp, decay
  FROM typed
  QUALIFY row_number() OVER (
    PARTITION BY period_id, player_id ORDER BY ingest_ts DESC, _file DESC, rating DESC NULLS LAST,
    rating_vt DESC NULLS LAST, rating_vz DESC NULLS LAST, rating_vp DESC NULLS LAST, decay DESC NULLS LAST,
    player_tag DESC NULLS LAST, race DESC NULLS LAST) = 1
)
SELECT * FROM pr
