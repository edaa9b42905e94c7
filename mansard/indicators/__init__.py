"""District-level price, rent and demographic indicators, computed from the cleaned tables."""
