"""Column helpers: record typing, date windows and text normalisation."""
