"""NumPy kernels for bounded-size inputs: a single text batch, shard, tile or histogram."""
