-- Dollar and euro columns of the macro table.
SELECT as_of, usd, eur FROM ({macro_table}) m
