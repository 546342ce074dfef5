"""DataFrame operators: the job steps and skew-safe building blocks."""
