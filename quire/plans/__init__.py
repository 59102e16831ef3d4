"""Jobs and reports over a landing folder of raw tables: each function takes a Spark
session and the folder and returns a DataFrame."""
