-- Order lines without an order key, every stored column unchanged.
SELECT * FROM raw_lineitem WHERE L_ORDERKEY IS NULL
