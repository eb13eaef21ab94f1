"""End-to-end analyses, each a function of a Spark session and a table folder."""
