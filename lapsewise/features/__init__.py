"""Feature tables: per policyholder from sources without a join key, and per policy from keyed sources."""
