-- Reporting calendar derived from the latest completed sale date.
WITH c AS (SELECT max(transaction_date) AS cutoff FROM transactions WHERE status = 'COMPLETED')
SELECT cutoff,
       date_trunc('year', cutoff)::DATE AS cur_start,
       cutoff AS cur_end,
       (date_trunc('year', cutoff) - INTERVAL 1 YEAR)::DATE AS prior_start,
       last_day((cutoff - INTERVAL 1 YEAR)::DATE) AS prior_end,
       (date_trunc('quarter', cutoff) - INTERVAL 3 MONTH)::DATE AS quarter_start,
       (date_trunc('quarter', cutoff) - INTERVAL 1 DAY)::DATE AS quarter_end,
       (date_trunc('year', cutoff) - INTERVAL 1 YEAR)::DATE AS velocity_start,
       (cutoff - (date_trunc('year', cutoff) - INTERVAL 1 YEAR)::DATE + 1)::INTEGER AS velocity_days
FROM c
