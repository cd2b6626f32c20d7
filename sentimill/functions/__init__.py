"""Column-level helpers: text cleaning and tokens, vector conversions and
hash buckets, score printing."""
