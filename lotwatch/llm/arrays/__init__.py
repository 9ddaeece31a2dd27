"""NumPy routines that operate on a single bounded batch of rows. Spark determines how rows are batched."""
