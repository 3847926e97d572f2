-- Per onboarded symbol: last stored date and where the next fetch starts.
WITH norm AS (
  SELECT CAST(timezone('America/New_York', ts) AS DATE) AS date, symbol,
         CASE WHEN (CAST("Open" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Open" END AS open,
         CASE WHEN (CAST("High" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "High" END AS high,
         CASE WHEN (CAST("Low" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Low" END AS low,
         "Close" AS close,
         CASE WHEN (CAST("Volume" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Volume" END AS volume
  FROM price_bars WHERE "Close" IS NOT NULL AND NOT (CAST("Close" AS VARCHAR) LIKE '%nan')),
last AS (SELECT symbol, max(date) AS last_date FROM norm GROUP BY symbol),
onboarded AS (SELECT DISTINCT symbol FROM ledger_entries WHERE ledger = 'onboarded')
SELECT o.symbol, l.last_date, coalesce(l.last_date, DATE '2016-12-31') AS resume_from,
       CASE WHEN l.last_date IS NULL THEN 'bootstrap' ELSE 'incremental' END AS mode
FROM onboarded o LEFT JOIN last l ON l.symbol = o.symbol
