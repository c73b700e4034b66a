SELECT * FROM gold_summary
