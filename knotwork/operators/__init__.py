"""Core DataFrame-to-DataFrame transformations. Operators are independent of the storage layer."""
