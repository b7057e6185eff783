"""Operators that prepare training text for language models: one module per operator.

Every operator takes a DataFrame and column names, keeps its own general result (spans,
matches, neighbours), and has beside it the query that runs it over the stored tables.
Null texts count as empty everywhere unless an operator says otherwise.
"""
