-- A store written in the same run holds the whole filled macro table.
SELECT * FROM ({macro_table}) m
