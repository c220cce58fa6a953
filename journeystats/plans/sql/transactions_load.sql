-- Distinct transactions usable by the models.
WITH t AS (SELECT * FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY ID_Transaction) = 1)
SELECT * FROM t WHERE deviceCategory IS NOT NULL AND Products IS NOT NULL AND CA IS NOT NULL AND NOT isnan(CA)
