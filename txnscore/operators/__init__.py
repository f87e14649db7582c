"""DataFrame transformations for data preparation, splitting, profiling and evaluation."""
