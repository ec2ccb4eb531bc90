"""Fuel-efficiency study: ingest a text file of fuel tests, then fit and validate a regression model of mpg."""
