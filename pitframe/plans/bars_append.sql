-- The keyed bar table: first landed normalized row per (symbol, date), with its year.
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
                 FROM norm) WHERE rn = 1)
SELECT symbol, date, open, high, low, close, volume, CAST(year(date) AS INTEGER) AS year FROM stored
