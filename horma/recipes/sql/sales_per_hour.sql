SELECT sale_time[1:2] AS hour, count(*) AS sales FROM receipts GROUP BY 1
