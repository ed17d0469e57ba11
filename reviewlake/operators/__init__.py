"""Table operators: DataFrame-to-DataFrame functions that compose with `DataFrame.transform`."""
