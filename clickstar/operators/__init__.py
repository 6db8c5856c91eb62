"""DataFrame operators: each takes and returns DataFrames and runs no action of its own,
except where a reliable checkpoint pins a layout (dense keys)."""
