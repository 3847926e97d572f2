-- Every stored bar with whether its symbol was an index member that day.
WITH spans AS (
  SELECT trim(ticker) AS ticker, 'SP500' AS index,
         CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(start_date) AS DATE) END AS date_added,
         CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(end_date) AS DATE) END AS date_removed
  FROM membership_rows),
valid_spans AS (SELECT * FROM spans WHERE ticker IS NOT NULL AND ticker <> '' AND date_added IS NOT NULL),
norm AS (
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
SELECT b.symbol, b.date, b.close,
       EXISTS (SELECT 1 FROM valid_spans s WHERE s.ticker = b.symbol AND s.date_added <= b.date
               AND (s.date_removed IS NULL OR b.date < s.date_removed)) AS in_index
FROM stored b
