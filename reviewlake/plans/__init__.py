"""The batch jobs and models: ingestion, the bronze, silver and gold layers, checks and reports."""
