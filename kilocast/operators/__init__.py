"""DataFrame transformations that are independent of storage locations and work on any keyed series."""
