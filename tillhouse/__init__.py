"""A Spark data warehouse for e-commerce events.

Raw messages are ingested into Bronze, cleaned and deduplicated into Silver, validated against data quality
rules and aggregated into Gold. Batch and streaming jobs share the same DataFrame operators.
"""
