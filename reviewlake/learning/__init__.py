"""Models trained on rated reviews to classify and score unrated reviews."""
