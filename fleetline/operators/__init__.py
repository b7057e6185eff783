"""DataFrame-to-DataFrame operators: flatten, de-duplication, merge, lookup, slicing."""
