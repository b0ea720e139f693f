"""DataFrame operators that are independent of table names and paths and support vectors of any dimension."""
