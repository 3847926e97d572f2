-- Outcome per requested symbol when every landed bar is stored into an empty table.
WITH norm AS (
  SELECT CAST(timezone('America/New_York', ts) AS DATE) AS date, symbol,
         CASE WHEN (CAST("Open" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Open" END AS open,
         CASE WHEN (CAST("High" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "High" END AS high,
         CASE WHEN (CAST("Low" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Low" END AS low,
         "Close" AS close,
         CASE WHEN (CAST("Volume" AS VARCHAR) LIKE '%nan') THEN NULL ELSE "Volume" END AS volume, landed_at, source_file
  FROM price_bars WHERE "Close" IS NOT NULL AND NOT (CAST("Close" AS VARCHAR) LIKE '%nan')),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                              ORDER BY landed_at, source_file, close ASC NULLS LAST,
                                                       open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, volume ASC NULLS LAST) AS rn
                 FROM norm) WHERE rn = 1),
per_symbol AS (SELECT symbol, count(*) AS n FROM stored GROUP BY symbol),
onboarded AS (SELECT DISTINCT symbol FROM ledger_entries WHERE ledger = 'onboarded'),
requests AS (
  SELECT symbol, 'update' AS mode FROM onboarded
  UNION ALL
  SELECT DISTINCT symbol, 'onboard' AS mode FROM fund_registry WHERE symbol NOT IN (SELECT symbol FROM onboarded))
SELECT r.symbol, r.mode, CAST(coalesce(p.n, 0) AS BIGINT) AS rows_written,
       r.mode = 'update' OR coalesce(p.n, 0) > 0 AS success
FROM requests r LEFT JOIN per_symbol p ON p.symbol = r.symbol
