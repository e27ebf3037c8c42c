-- Tickets usr_001 may see through store, region, country or full grants.
WITH g AS (SELECT * FROM access_grants WHERE user_name = 'usr_001'),
v AS (
  SELECT s.store_id FROM stores s JOIN g ON (g.scope_type = 'STORE' AND g.scope_value = s.store_id)
    OR (g.scope_type = 'REGION' AND g.scope_value = s.region) OR (g.scope_type = 'COUNTRY' AND g.scope_value = s.country))
SELECT transaction_id, transaction_date, store_id, total_amount, status FROM transactions t
WHERE EXISTS (SELECT 1 FROM g WHERE scope_type = 'ALL') OR t.store_id IN (SELECT store_id FROM v)
