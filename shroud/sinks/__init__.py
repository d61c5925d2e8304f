"""Writers: lake tables, managed catalog tables and JDBC tables."""
