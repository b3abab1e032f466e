"""Cache and workload analyses built on the trace operators."""
