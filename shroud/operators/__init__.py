"""Table-level transforms and reports, each a function of DataFrames."""
