-- Rating of each team at 2026-05-01, with daily points and change over the 30 and 90 days before.
WITH latest AS (
  SELECT * FROM rating_histories
  QUALIFY row_number() OVER (PARTITION BY legacy_uid ORDER BY ingest_ts DESC, _file DESC) = 1
), points AS (
  SELECT legacy_uid AS uid, unnest(timestamps) AS t, unnest(generate_series(1, len(timestamps))) AS pos, ratings
  FROM latest
), daily AS (
  SELECT uid, t, ratings[pos] AS rating, (epoch(TIMESTAMPTZ '2026-05-01 00:00:00+00') - t) / 86400 AS age
  FROM points WHERE age BETWEEN 0 AND 90
  QUALIFY row_number() OVER (PARTITION BY uid, t // 86400 ORDER BY t DESC, pos DESC) = 1
), ends AS (
  SELECT uid, days, count(*) AS points,
    list(rating ORDER BY t)[1] AS first_rating, list(rating ORDER BY t DESC)[1] AS last_rating
  FROM daily JOIN (VALUES (30), (90)) w(days) ON age <= days
  GROUP BY uid, days
)
SELECT l.uid, l.last_rating AS rating,
  coalesce(s.points, 0) AS points_30, CASE WHEN s.points >= 2 THEN s.last_rating - s.first_rating END AS change_30,
  l.points AS points_90, CASE WHEN l.points >= 2 THEN l.last_rating - l.first_rating END AS change_90
FROM ends l LEFT JOIN ends s ON s.uid IS NOT DISTINCT FROM l.uid AND s.days = 30
WHERE l.days = 90
