"""Indexes built once per trace to serve later queries with minimal I/O."""
