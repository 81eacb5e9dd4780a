"""Taxi trip warehouse on Spark: ingestion, modelling, validation and reporting."""
