"""Steps that the operators run inside their tasks, each on one row or on a bounded slice of rows."""
