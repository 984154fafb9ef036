SELECT business_date, channel, count(*) AS feed_rows, count(DISTINCT txn_id) AS transactions,
       count(*) FILTER (copy > 1) AS replayed_rows, count(*) FILTER (copy = 2) AS replayed_transactions,
       CAST(coalesce(sum(amount) FILTER (copy > 1), 0) AS DECIMAL(28,2)) AS replayed_amount,
       count(*) FILTER (copy > 1) / count(*) AS replay_rate
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id) AS copy FROM sl_transactions) GROUP BY 1, 2
