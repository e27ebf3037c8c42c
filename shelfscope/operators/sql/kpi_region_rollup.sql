-- GMV per square metre, average ticket and loyalty penetration per region and month.
WITH st AS (SELECT store_id, min(region) AS region, min(size_sqm) AS size_sqm FROM stores GROUP BY 1),
sm AS (
  SELECT t.store_id, date_trunc('month', t.transaction_date)::DATE AS month,
         sum(t.total_amount) FILTER (WHERE t.status = 'COMPLETED' AND t.total_amount > 0) AS gmv,
         count(*) FILTER (WHERE t.status = 'COMPLETED' AND t.total_amount > 0) AS valid_tickets,
         count(*) AS tickets,
         count(*) FILTER (WHERE t.loyalty_card) AS card_tickets
  FROM transactions t GROUP BY 1, 2),
j AS (SELECT sm.*, st.region, st.size_sqm FROM sm JOIN st ON st.store_id = sm.store_id)
SELECT region, month,
       count(*) FILTER (WHERE valid_tickets > 0) AS selling_stores,
       coalesce(sum(gmv), 0) AS gmv,
       sum(size_sqm) FILTER (WHERE valid_tickets > 0 AND size_sqm > 0) AS area_sqm,
       sum(gmv) FILTER (WHERE valid_tickets > 0 AND size_sqm > 0)::DOUBLE
         / nullif(sum(size_sqm) FILTER (WHERE valid_tickets > 0 AND size_sqm > 0), 0) AS gmv_per_sqm,
       sum(valid_tickets) AS valid_tickets,
       sum(gmv)::DOUBLE / nullif(sum(valid_tickets), 0) AS avg_ticket,
       sum(tickets) AS tickets, sum(card_tickets) AS card_tickets,
       100.0 * sum(card_tickets) / nullif(sum(tickets), 0) AS penetration_pct
FROM j GROUP BY region, month
