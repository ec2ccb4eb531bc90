"""Sleep study: ingest CSV exports and train classifiers that distinguish insomnia from sleep apnea."""
