"""DataFrame transformations: flattening, cleaning, version resolution and skew-safe building blocks."""
