-- Tickers, spans, active and ended spans of the parsed membership history.
WITH spans AS (
  SELECT trim(ticker) AS ticker, 'SP500' AS index,
         CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(start_date) AS DATE) END AS date_added,
         CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(trim(end_date) AS DATE) END AS date_removed
  FROM membership_rows),
valid_spans AS (SELECT * FROM spans WHERE ticker IS NOT NULL AND ticker <> '' AND date_added IS NOT NULL)
SELECT CAST(count(DISTINCT ticker) AS BIGINT) AS tickers, CAST(count(*) AS BIGINT) AS spans,
       CAST(count(*) FILTER (WHERE date_removed IS NULL) AS BIGINT) AS active_spans,
       CAST(count(*) FILTER (WHERE date_removed IS NOT NULL) AS BIGINT) AS ended_spans
FROM valid_spans
