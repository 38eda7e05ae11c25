"""Runnable jobs: each reads a folder of input tables and returns a DataFrame.

:mod:`.reads` holds the read-only reports and leaderboards; :mod:`.jobs` the
jobs that write the tweet store and the vote table.
"""
