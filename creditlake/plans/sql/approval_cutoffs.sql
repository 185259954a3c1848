-- What approving every application up to each default probability would lend and lose.
WITH amounts AS (
  SELECT application_id, max_by(loan_amnt, batch_id) AS amount
  FROM loan_records WHERE loan_amnt IS NOT NULL GROUP BY application_id
),
used AS (
  SELECT DISTINCT s.application_id, s.label, s.probability[2] AS cutoff, a.amount
  FROM loan_scores s JOIN amounts a USING (application_id)
  WHERE s.label IS NOT NULL AND s.probability[2] IS NOT NULL AND NOT isnan(s.probability[2])
),
steps AS (
  SELECT cutoff, count(*) AS n, count(*) FILTER (WHERE label = 1) AS bad, sum(amount) AS lent,
         coalesce(sum(amount) FILTER (WHERE label = 1), 0) AS lost
  FROM used GROUP BY cutoff
),
sums AS (
  SELECT cutoff, sum(n) OVER w AS approved, sum(bad) OVER w AS defaults, sum(lent) OVER w AS lent, sum(lost) OVER w AS lost,
         sum(n) OVER () AS everyone
  FROM steps WINDOW w AS (ORDER BY cutoff)
)
SELECT cutoff, CAST(approved AS BIGINT) AS approved, approved / everyone AS approved_share, CAST(defaults AS BIGINT) AS defaults,
       defaults / approved AS default_rate, CAST(lent AS BIGINT) AS amount_lent, CAST(lost AS BIGINT) AS amount_defaulted
FROM sums
