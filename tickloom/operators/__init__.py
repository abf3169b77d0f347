"""DataFrame transformations, independent of the system clock and of table storage locations."""
