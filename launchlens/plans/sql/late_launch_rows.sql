-- uses: current_launches
SELECT CAST(year(data_lanca) AS INTEGER) AS ano, count(*) AS rows,
       count(*) FILTER (WHERE d > 180) AS late_rows, CAST(max(d) AS BIGINT) AS max_days,
       count(*) FILTER (WHERE d > 180) / count(*) AS share_late
FROM (SELECT data_lanca, date_diff('day', data_lanca, CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS d
      FROM cur WHERE data_lanca IS NOT NULL)
GROUP BY 1
