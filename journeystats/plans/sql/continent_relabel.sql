-- Continents with an order prefix.
WITH t AS (SELECT * FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY ID_Transaction) = 1)
SELECT ID_Transaction, continent,
       CASE continent WHEN 'Americas' THEN '1.Americas' WHEN 'Asia' THEN '2.Asia' WHEN 'Europe' THEN '3.Europe'
                      WHEN 'Oceania' THEN '4.Oceania' WHEN 'Africa' THEN '5.Africa' WHEN '(not set)' THEN '6.(not set)'
                      ELSE continent END AS continent_label
FROM t
