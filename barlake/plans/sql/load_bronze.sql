SELECT ticker, source_file, line_no, snapshot_at, "date", "close", high, low, "open", volume FROM bronze
