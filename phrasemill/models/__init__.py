"""Sentiment and topic models over term vectors."""
