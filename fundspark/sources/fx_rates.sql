-- Pesos per dollar ('PROM') and per euro ('EUR') for every day of the macro table.
WITH m AS ({macro_table})
SELECT as_of, 'PROM' AS currency, usd AS fx FROM m
UNION ALL
SELECT as_of, 'EUR' AS currency, eur AS fx FROM m
