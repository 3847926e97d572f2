-- Every stored bar with the membership, fundamentals, estimate and policy rate known on its day.
WITH bars AS (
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
  FROM stored b),
fundamentals AS (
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
  fund_kept AS (SELECT * FROM fund WHERE market_cap IS NOT NULL AND market_cap <> 0),
  ciks AS (
    SELECT upper(ticker) AS ticker_key, arg_max(cik_str, entry) AS cik
    FROM ticker_map WHERE ticker IS NOT NULL AND cik_str IS NOT NULL GROUP BY upper(ticker)),
  docs AS (
    SELECT cik, CAST(json_extract(payload, '$.filings.recent.form') AS VARCHAR[]) AS f,
           CAST(json_extract(payload, '$.filings.recent.filingDate') AS VARCHAR[]) AS d
    FROM filing_payloads WHERE json_valid(payload)),
  pairs AS (
    SELECT cik, f[i] AS form, d[i] AS ds
    FROM (SELECT cik, f, d, unnest(range(1, least(len(f), len(d)) + 1)) AS i FROM docs WHERE f IS NOT NULL AND d IS NOT NULL)),
  filings AS (
    SELECT DISTINCT cik, form, CASE WHEN regexp_matches(ds, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(ds AS DATE) END AS filing_date
    FROM pairs WHERE form IN ('10-K', '10-Q')
      AND (CASE WHEN regexp_matches(ds, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(ds AS DATE) END) IS NOT NULL),
  probes AS (SELECT DISTINCT symbol, collected_on FROM quotes),
  as_of_filing AS (
    SELECT p.symbol, p.collected_on, c.cik,
           (SELECT max(fl.filing_date) FROM filings fl WHERE fl.cik = c.cik AND fl.filing_date <= p.collected_on) AS filing_date
    FROM probes p LEFT JOIN ciks c ON c.ticker_key = upper(p.symbol)),
  dated AS (
    SELECT f.symbol, coalesce(a.filing_date, f.collected_on) AS period_start_date, a.filing_date IS NOT NULL AS report_date_known,
           f.market_cap, f.enterprise_value, f.trailing_pe, f.forward_pe, f.price_to_book, f.trailing_eps, f.forward_eps, f.total_revenue, f.profit_margin, f.collected_at
    FROM fund_kept f LEFT JOIN as_of_filing a ON a.symbol = f.symbol AND a.collected_on = f.collected_on
    WHERE f.symbol NOT IN (SELECT symbol FROM fund_registry))
  SELECT symbol, period_start_date, report_date_known, market_cap, enterprise_value, trailing_pe, forward_pe, price_to_book, trailing_eps, forward_eps, total_revenue, profit_margin, collected_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, period_start_date ORDER BY collected_at) AS rn FROM dated) WHERE rn = 1),
estimates AS (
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
  SELECT symbol, period_start_date, analyst_target_mean, analyst_target_low, analyst_target_high, analyst_recommendation, analyst_count, report_date_known FROM analyst_stored),
vintages AS (
  SELECT date AS period, realtime_start AS report_date, value
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start
                                     ORDER BY landed_at, extract_id, value ASC NULLS LAST) AS rn
        FROM vintage_obs WHERE series_id = 'POLICYRATED')
  WHERE rn = 1 AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) LIKE '%nan')),
intervals AS (
  SELECT *, coalesce(lead(report_date) OVER (PARTITION BY period ORDER BY report_date) - 1, DATE '9999-12-31') AS valid_to
  FROM vintages),
days AS (SELECT DISTINCT date FROM bars),
macro AS (
  SELECT d.date, arg_max(i.value, i.period) AS macro_value
  FROM days d JOIN intervals i ON i.report_date <= d.date AND i.valid_to >= d.date GROUP BY d.date),
known AS (
  SELECT b.symbol, b.date, arg_max({'cap': f.market_cap, 'pe': f.trailing_pe}, f.period_start_date) AS f
  FROM bars b JOIN fundamentals f ON f.symbol = b.symbol AND f.period_start_date <= b.date
       AND CAST(timezone('UTC', f.collected_at) AS DATE) <= b.date
  GROUP BY b.symbol, b.date),
expected AS (
  SELECT b.symbol, b.date, arg_max(e.analyst_target_mean, e.period_start_date) AS target
  FROM bars b JOIN estimates e ON e.symbol = b.symbol AND e.period_start_date <= b.date
  GROUP BY b.symbol, b.date)
SELECT b.symbol, b.date, b.close, b.in_index, k.f.cap AS market_cap, k.f.pe AS trailing_pe,
       x.target AS analyst_target_mean, m.macro_value
FROM bars b
LEFT JOIN known k ON k.symbol = b.symbol AND k.date = b.date
LEFT JOIN expected x ON x.symbol = b.symbol AND x.date = b.date
LEFT JOIN macro m ON m.date = b.date
