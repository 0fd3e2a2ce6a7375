"""DataFrame operators: series layout, features, percentiles, detectors, evaluation, networks."""
