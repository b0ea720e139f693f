"""Kernels that process a batch of texts within a single task, and planners that operate on a bounded histogram."""
