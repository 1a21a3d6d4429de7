"""Incremental refresh of results as new exports or brokerage files arrive."""
