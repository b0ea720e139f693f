"""Cluster utilities used by every job: session setup, shared storage and Python task execution."""
