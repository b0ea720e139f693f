"""Column expressions. Arguments are column names or SQL expressions, and ``*_sql`` helpers return SQL strings."""
