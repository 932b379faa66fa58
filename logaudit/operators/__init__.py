"""DataFrame transforms: privacy, metrics, keyed tables, landing objects, quality."""
