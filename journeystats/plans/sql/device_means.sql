-- Mean items and revenue per device.
WITH t AS (SELECT * FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY ID_Transaction) = 1)
SELECT deviceCategory, CAST(count(*) AS BIGINT) AS n, avg(CAST(Products AS DOUBLE)) AS mean_products,
       avg(CASE WHEN isnan(CA) THEN NULL ELSE CA END) AS mean_ca
FROM t WHERE deviceCategory IS NOT NULL GROUP BY 1
