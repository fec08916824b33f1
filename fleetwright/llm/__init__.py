"""Operators that turn a web corpus into training data for language models.

Nothing else in Fleetwright imports this package. Its README lists the operators and how they scale.
"""
