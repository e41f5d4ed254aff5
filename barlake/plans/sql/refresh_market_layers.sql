-- landed: refresh with symbol QBRX11
SELECT * FROM gold
