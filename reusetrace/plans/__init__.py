"""Strategies for distributing ordered, skewed or iterative workloads with bounded task sizes."""
