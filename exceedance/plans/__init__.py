"""End-to-end jobs. Each job takes a Spark session and the folder holding the tables."""
