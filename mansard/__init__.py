"""Land, clean and analyse a city's housing open data with Apache Spark."""
