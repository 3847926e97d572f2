-- Universe, onboarded, quarantined and remaining counts, and runs left at 50 a run.
WITH files AS (
  SELECT file_name, index_label, as_of, string_split_regex(content, '\r?\n') AS lines FROM holding_files),
with_header AS (
  SELECT *, list_filter(lines, lambda x: starts_with(x, 'Ticker,'))[1] AS header_line FROM files),
located AS (
  SELECT file_name, index_label, as_of, lines, list_position(lines, header_line) AS hpos,
         list_transform(regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: trim(CASE WHEN f = '' THEN NULL WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END)) AS header
  FROM with_header WHERE header_line IS NOT NULL),
body AS (
  SELECT file_name, index_label, as_of, header,
         unnest(lines[hpos + 1:]) AS line, generate_subscripts(lines[hpos + 1:], 1) AS line_no
  FROM located),
parsed AS (
  SELECT file_name, index_label, as_of, CAST(line_no AS INTEGER) AS line_no, header,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN f = '' THEN NULL WHEN f LIKE '"%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM body WHERE line <> ''),
scan AS (
  SELECT file_name, index_label, as_of, line_no,
         CASE WHEN coalesce(list_position(header, 'Ticker'), 0) > 0 THEN fields[list_position(header, 'Ticker')] END AS ticker,
         CASE WHEN coalesce(list_position(header, 'Name'), 0) > 0 THEN fields[list_position(header, 'Name')] END AS name,
         CASE WHEN coalesce(list_position(header, 'Asset Class'), 0) > 0 THEN fields[list_position(header, 'Asset Class')] END AS asset_class,
         CASE WHEN coalesce(list_position(header, 'Market Value'), 0) > 0 THEN fields[list_position(header, 'Market Value')] END AS market_value_text,
         list_contains(header, 'Asset Class') AS has_asset_class
  FROM parsed),
clean AS (
  SELECT file_name, as_of, line_no,
         CASE ticker WHEN 'BRKB' THEN 'BRK-B' WHEN 'BFB' THEN 'BF-B' WHEN 'GEFB' THEN 'GEF-B'
                     WHEN 'CRDA' THEN 'CRD-A' WHEN 'MOGA' THEN 'MOG-A' ELSE ticker END AS symbol,
         name,
         CASE WHEN CAST(TRY_CAST(regexp_replace(market_value_text, '[$,]', '', 'g') AS DOUBLE) AS VARCHAR) LIKE '%nan' THEN NULL
              ELSE TRY_CAST(regexp_replace(market_value_text, '[$,]', '', 'g') AS DOUBLE) END AS market_value,
         index_label AS index
  FROM scan
  WHERE ticker IS NOT NULL AND ticker NOT IN ('-', '', 'CASH')
    AND (NOT has_asset_class OR coalesce(asset_class = 'Equity', false))
    AND NOT coalesce(regexp_matches(name, '(?i)\b(CVR|RIGHT|RIGHTS|ESCROW|WARRANT)\b'), false)),
merged AS (
  SELECT as_of, symbol,
         (min({'n': market_value IS NULL, 'v': -market_value, 'name': name}) FILTER (WHERE name IS NOT NULL)).name AS name,
         max(market_value) AS market_value,
         CASE WHEN bool_or(index = 'SP500') AND bool_or(index = 'RUT2000') THEN 'SP500,RUT2000' ELSE max(index) END AS index
  FROM clean GROUP BY as_of, symbol),
snapshot_dates AS (SELECT DISTINCT as_of FROM holding_files),
snapshots AS (
  SELECT as_of, symbol, name, market_value, index FROM merged WHERE as_of IN (SELECT as_of FROM snapshot_dates)
  UNION ALL
  SELECT d.as_of, r.symbol, r.fund_name AS name, CAST(NULL AS DOUBLE) AS market_value,
         CASE WHEN r.kind = 'sector' THEN 'SECTOR_ETF' ELSE 'BROAD_ETF' END AS index
  FROM snapshot_dates d CROSS JOIN fund_registry r
  WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.as_of = d.as_of AND m.symbol = r.symbol)),
per_symbol AS (
  SELECT symbol, min(as_of) AS date_added, max(as_of) AS last_seen,
         arg_max({'name': name, 'market_value': market_value, 'index': index}, as_of) AS a
  FROM snapshots GROUP BY symbol),
universe AS (
  SELECT symbol, a.name AS name, a.market_value AS market_value, a.index AS index, date_added,
         (SELECT min(d.as_of) FROM snapshot_dates d WHERE d.as_of > p.last_seen) AS date_removed
  FROM per_symbol p),
o AS (SELECT DISTINCT ON (seq) * FROM fetch_outcomes WHERE symbol IS NOT NULL),
last_ok AS (SELECT symbol, max(seq) AS ok_seq FROM o WHERE coalesce(success, false) GROUP BY symbol),
streaks AS (
  SELECT o.symbol, count(*) AS failures
  FROM o LEFT JOIN last_ok l ON l.symbol = o.symbol
  WHERE NOT coalesce(o.success, false) AND (l.ok_seq IS NULL OR o.seq > l.ok_seq)
  GROUP BY o.symbol),
quarantined AS (SELECT symbol FROM streaks WHERE failures >= 5),
flags AS (
  SELECT u.symbol,
         u.symbol IN (SELECT symbol FROM ledger_entries WHERE ledger = 'onboarded') AS is_on,
         u.symbol IN (SELECT symbol FROM quarantined) AS is_q
  FROM (SELECT DISTINCT symbol FROM universe) u),
c AS (SELECT count(*) AS universe, count(*) FILTER (WHERE is_on) AS onboarded,
             count(*) FILTER (WHERE is_q AND NOT is_on) AS quarantined FROM flags)
SELECT CAST(universe AS BIGINT) AS universe, CAST(onboarded AS BIGINT) AS onboarded,
       CAST(quarantined AS BIGINT) AS quarantined,
       CAST(universe - onboarded - quarantined AS BIGINT) AS remaining,
       CAST(ceil((universe - onboarded - quarantined) / 50.0) AS BIGINT) AS runs_left
FROM c
