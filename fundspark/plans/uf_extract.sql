-- UF values after the retirement extract's lower bound.
WITH b AS ({retirement_bound})
SELECT m.as_of, m.uf FROM ({macro_table}) m, b WHERE m.as_of > b.bound
