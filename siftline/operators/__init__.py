"""DataFrame operators for features, fitting, scoring and metrics, and the skew-safe primitives they use."""
