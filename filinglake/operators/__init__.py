"""Generic DataFrame transformations, parameterized by column name, with no banking logic."""
