"""Jobs over the deposit-hold tables: each takes (spark, data folder) and returns a DataFrame."""
