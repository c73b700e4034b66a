"""Names of the warehouse tables and views maintained by the jobs."""

# Bronze: raw ingested data, flattened but otherwise unchanged.
REVIEWS = "bronze.reviews"
PRODUCTS = "bronze.reviews__products"
CATALOG = "bronze.product_ratings"
CLEAN_PRODUCTS = "bronze.clean_review_products"
REVIEW_ARCHIVE = "archive.reviews"

# Silver: business column names and defaults.
STAGED_REVIEWS = "silver.stg_reviews"
STAGED_RATINGS = "silver.stg_product_ratings"
REVIEW_HISTORY = "silver.review_history"

# Gold: metrics and reports.
PRODUCT_SUMMARY = "gold.product_summary"
RATINGS_SUMMARY = "gold.product_ratings_summary"
TOP_PRODUCTS = "gold.top_products_by_reviews"
TOP_PRODUCTS_REPORT = "gold.top_products_report"
MERCHANT_SUMMARIES = "gold.product_summary_by_merchant"
RUNNING_SUMMARY = "gold.running_product_summary"
EARLIER_SUMMARY = "gold.earlier_product_summary"
DAILY_SENTIMENT = "gold.daily_sentiment"
NEGATIVE_ALERTS = "gold.negative_alerts"
REACH_SKETCHES = "gold.monthly_reach_sketches"

# Catalog lookups.
LOOKUP_QUEUE = "lookups.queue"
ACCEPTED_LOOKUPS = "lookups.accepted"
REJECTED_LOOKUPS = "lookups.rejected"
SEEN_MENTIONS = "lookups.seen_mentions"
SEEN_ANSWERS = "lookups.seen_answers"
LOOKUP_MATCHES = "lookups.matches"

# Quarantine: rejected rows, each with a `reason`.
QUARANTINED_PAGES = "quarantine.pages"
QUARANTINED_LOOKUPS = "quarantine.lookups"
QUARANTINED_REVIEWS = "quarantine.reviews"
QUARANTINED_ANSWERS = "quarantine.answers"
QUARANTINED_PRODUCTS = "quarantine.review_products"
COMPACTED_REVIEWS = "quarantine.compacted_reviews"
COMPACTED_PRODUCTS = "quarantine.compacted_review_products"
COMPACTED_CATALOG = "quarantine.compacted_product_ratings"

# Audit: job logs and data quality results.
QUALITY_REPORT = "audit.quality_report"
ARRIVAL_QUALITY = "audit.arrival_quality"
LOAD_AUDIT = "audit.load_rows"
LOAD_REPORTS = "audit.load_reports"
MERGE_LOG = "audit.merge_log"
REPLAYED_LOADS = "audit.replayed_loads"

# Trained models.
SENTIMENT_MODEL = "models.text_sentiment"
RATING_MODEL = "models.product_rating"
