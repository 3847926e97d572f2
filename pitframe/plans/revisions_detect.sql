-- Per series with rows landed from 2026-12-23: new vintages of periods already stored before then.
WITH clean_of AS (
  SELECT * FROM (
    SELECT *, landed_at < TIMESTAMPTZ '2026-12-23 00:00:00+00' AS is_stored,
           row_number() OVER (PARTITION BY landed_at < TIMESTAMPTZ '2026-12-23 00:00:00+00', series_id, date, realtime_start
                              ORDER BY landed_at, extract_id, value ASC NULLS LAST) AS rn
    FROM vintage_obs) WHERE rn = 1 AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan')),
stored AS (SELECT DISTINCT series_id, date, realtime_start FROM clean_of WHERE is_stored),
incoming AS (SELECT DISTINCT series_id, date, realtime_start FROM clean_of WHERE NOT is_stored)
SELECT i.series_id,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stored s WHERE s.series_id = i.series_id AND s.date = i.date)
                            AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.series_id = i.series_id AND s.date = i.date
                                            AND s.realtime_start = i.realtime_start)) AS BIGINT) AS revisions
FROM incoming i GROUP BY i.series_id
