-- Per intake batch: rows, rows arriving more than 20 days after application, largest delay in days.
WITH d AS (
  SELECT batch_id, (epoch_us(received_at) - epoch_us(applied_at)) / 86400000000.0 AS delay FROM loan_records
)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE delay > 20) AS late_rows,
       count(*) FILTER (WHERE delay > 20) / count(*) AS late_share, max(delay) AS max_delay_days
FROM d GROUP BY batch_id
