"""DataFrame -> DataFrame operators: corpus profiles, token statistics,
features, key-based splits, metrics and keyed upserts."""
