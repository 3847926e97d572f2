-- Net-new (symbol, date) keys per symbol from bars landed since 2026-01-01 over those landed before.
WITH norm AS (
  SELECT CAST(timezone('America/New_York', ts) AS DATE) AS date, symbol,
         CASE WHEN (CAST("Open" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Open" END AS open,
         CASE WHEN (CAST("High" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "High" END AS high,
         CASE WHEN (CAST("Low" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Low" END AS low,
         "Close" AS close,
         CASE WHEN (CAST("Volume" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Volume" END AS volume, landed_at, source_file, landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS early
  FROM price_bars WHERE "Close" IS NOT NULL AND NOT (CAST("Close" AS VARCHAR) LIKE '%nan')),
stored AS (SELECT DISTINCT symbol, date FROM norm WHERE early),
incoming AS (SELECT DISTINCT symbol, date FROM norm WHERE NOT early)
SELECT i.symbol, CAST(count(*) FILTER (WHERE s.symbol IS NULL) AS BIGINT) AS net_new
FROM incoming i LEFT JOIN stored s ON s.symbol = i.symbol AND s.date = i.date
GROUP BY i.symbol
