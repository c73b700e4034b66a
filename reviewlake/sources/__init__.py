"""Data sources: the review service, its raw responses and the landing folder."""
