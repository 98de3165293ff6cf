-- uses: current_launches, igpm
SELECT index_month, count(*) AS launches
FROM (SELECT CAST(date_trunc('month', data_lanca) - INTERVAL 1 MONTH AS DATE) AS index_month
      FROM cur WHERE data_lanca IS NOT NULL)
WHERE index_month NOT IN (SELECT month FROM igpm)
GROUP BY index_month
