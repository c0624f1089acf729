"""Column functions that parse the raw formats row by row, without a shuffle."""
