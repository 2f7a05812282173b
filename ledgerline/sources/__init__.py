"""Where data comes from and goes to: raw feeds, CSV files, layer tables, JDBC."""
