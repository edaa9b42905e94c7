"""Data quality reports on the delivered data and on the effects of cleaning it."""
