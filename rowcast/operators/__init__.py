"""Generic DataFrame-to-DataFrame transformations."""
