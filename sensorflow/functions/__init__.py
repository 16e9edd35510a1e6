"""Column functions and skew-safe ordering helpers used across the operators."""
