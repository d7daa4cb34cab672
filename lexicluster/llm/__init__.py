"""Preparation of text for training language models: mixing, filtering,
deduplication, scoring, formatting and sharding, each as a Spark job."""
