-- Stamped market-cap rows conformed to the fundamentals columns.
WITH quotes AS (
  SELECT symbol, collected_at, CAST(timezone('UTC', collected_at) AS DATE) AS collected_on, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload
  FROM quote_payloads),
fund AS (
  SELECT symbol, collected_on, CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.marketCap') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.marketCap') AS DOUBLE) END AS market_cap,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.enterpriseValue') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.enterpriseValue') AS DOUBLE) END AS enterprise_value,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.trailingPE') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.trailingPE') AS DOUBLE) END AS trailing_pe,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.forwardPE') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.forwardPE') AS DOUBLE) END AS forward_pe,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.priceToBook') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.priceToBook') AS DOUBLE) END AS price_to_book,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.trailingEps') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.trailingEps') AS DOUBLE) END AS trailing_eps,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.forwardEps') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.forwardEps') AS DOUBLE) END AS forward_eps,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.totalRevenue') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.totalRevenue') AS DOUBLE) END AS total_revenue,
         CASE WHEN CAST(TRY_CAST(json_extract_string(payload, '$.profitMargins') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.profitMargins') AS DOUBLE) END AS profit_margin, collected_at
  FROM quotes),
fund_kept AS (SELECT * FROM fund WHERE market_cap IS NOT NULL AND market_cap <> 0)
SELECT symbol, market_cap, CAST(NULL AS DOUBLE) AS enterprise_value, CAST(NULL AS BOOLEAN) AS report_date_known, collected_on AS period_start_date, collected_on AS period_end_date, collected_on AS report_date, 'post-market' AS report_time_marker, 'yfinance' AS source, collected_at FROM fund_kept
