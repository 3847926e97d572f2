-- Holdings lines after each file's header, fields picked by header name.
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
  FROM parsed)
SELECT file_name, index_label, as_of, line_no, ticker, name, asset_class, market_value_text FROM scan
