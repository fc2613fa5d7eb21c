SELECT * EXCLUDE (rewritten) FROM (${preprocess_lookback_upsert})
