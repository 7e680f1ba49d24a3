"""Constants for the two engines and their gateway."""

# Engine names reported in metrics by the bounded (dense) and unbounded (sparse) engines.
DENSE_ENGINE = "c_mpi_omp"
SPARSE_ENGINE = "apache_spark"

# Range of board sizes accepted by at least one engine, as base-2 exponents.
MIN_POW, MAX_POW = 3, 12

# How long the gateway waits for an engine's reply.
REPLY_TIMEOUT_S = 60
