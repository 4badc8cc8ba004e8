"""Bronze, silver and gold tables of quarterly bank filings, built with Spark."""

__version__ = "0.1.0"
