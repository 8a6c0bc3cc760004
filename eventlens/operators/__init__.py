"""Reusable building blocks the jobs are composed of."""
