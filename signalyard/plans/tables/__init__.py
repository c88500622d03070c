"""Reading and writing keyed tables, CSV files and relational databases."""
