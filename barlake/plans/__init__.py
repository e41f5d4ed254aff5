"""Whole jobs: each reads the landed tables from a folder and returns a DataFrame.

``batch`` holds the read-only jobs, ``layers`` the jobs that write bronze,
silver and gold, ``decisions`` the rule and audit jobs and ``replay`` the
time-travel checks of recorded decisions.
"""
