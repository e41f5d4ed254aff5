SELECT * FROM lineage_bars
