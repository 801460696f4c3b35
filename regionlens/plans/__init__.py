"""Jobs: load the landed tables from a data folder and run operators."""
