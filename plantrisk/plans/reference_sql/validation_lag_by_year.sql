WITH x AS (SELECT substr(ReceiptDate, 1, 4) AS year,
      date_diff('day', (CASE WHEN regexp_matches(substr(ReceiptDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(ReceiptDate, 1, 10), '%Y-%m-%d') AS DATE) END), (CASE WHEN regexp_matches(substr(CompletionCheckDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(CompletionCheckDate, 1, 10), '%Y-%m-%d') AS DATE) END)) AS lag FROM raw_filings)
SELECT year, count(*) AS filings, avg(lag) AS mean_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM x WHERE lag IS NOT NULL GROUP BY 1
