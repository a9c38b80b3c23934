"""Column-level functions: address cleaning, site ids and NPI checks."""
