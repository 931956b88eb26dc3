"""Brute-force, pure Python reference implementations of the jobs, which share no logic with the library."""
