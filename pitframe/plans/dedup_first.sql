-- First landed row per (symbol, ts): landing time, then file name, then the smaller close.
SELECT symbol, ts, "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits", source_file, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts
                                   ORDER BY landed_at, source_file, "Close" ASC NULLS LAST,
                                   "Open" ASC NULLS LAST, "High" ASC NULLS LAST, "Low" ASC NULLS LAST, "Volume" ASC NULLS LAST,
                                   "Dividends" ASC NULLS LAST, "Stock_Splits" ASC NULLS LAST) AS rn
      FROM price_bars)
WHERE rn = 1
