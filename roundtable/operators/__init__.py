"""DataFrame operators.  Each takes and returns DataFrames and works on every group at once."""
