"""DataFrame -> DataFrame transforms: cleaning, aggregates, profiles, checks."""
