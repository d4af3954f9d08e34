"""Generic DataFrame transformations, independent of the ride and food domains."""
