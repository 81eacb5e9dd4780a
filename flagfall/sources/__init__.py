"""Trip data sources and storage: feeds, landing folder, zone lookup and stored tables."""
