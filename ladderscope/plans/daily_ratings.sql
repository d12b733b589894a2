-- Last rating observation of each UTC day per team uid over the 30 days before 2026-06-01.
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
