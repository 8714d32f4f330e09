"""Data sources: message topics, landing zone files and storage buckets."""
