-- Analyst consensus of payloads with a usable mean target.
WITH quotes AS (
  SELECT symbol, collected_at, CAST(timezone('UTC', collected_at) AS DATE) AS collected_on, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload
  FROM quote_payloads),
analyst AS (
  SELECT symbol, CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.targetMeanPrice') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.targetMeanPrice') AS DOUBLE) END AS analyst_target_mean,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.targetLowPrice') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.targetLowPrice') AS DOUBLE) END AS analyst_target_low,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.targetHighPrice') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.targetHighPrice') AS DOUBLE) END AS analyst_target_high,
         CAST(CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.recommendationMean') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.recommendationMean') AS DOUBLE) END AS VARCHAR) AS analyst_recommendation,
         CASE WHEN CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.numberOfAnalystOpinions') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.numberOfAnalystOpinions') AS DOUBLE) END = floor(CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.numberOfAnalystOpinions') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.numberOfAnalystOpinions') AS DOUBLE) END) THEN CAST(CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.numberOfAnalystOpinions') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.numberOfAnalystOpinions') AS DOUBLE) END AS BIGINT) END AS analyst_count,
         false AS report_date_known, collected_on AS period_start_date, collected_on AS period_end_date,
         collected_on AS report_date, 'post-market' AS report_time_marker, collected_at
  FROM quotes),
analyst_kept AS (SELECT * FROM analyst WHERE analyst_target_mean IS NOT NULL AND analyst_target_mean <> 0),
analyst_stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, period_start_date ORDER BY collected_at) AS rn
                 FROM analyst_kept WHERE symbol NOT IN (SELECT symbol FROM fund_registry)) WHERE rn = 1)
SELECT symbol, analyst_target_mean, analyst_target_low, analyst_target_high, analyst_recommendation, analyst_count, report_date_known, period_start_date, period_end_date, report_date, report_time_marker FROM analyst_kept
