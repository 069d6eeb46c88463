"""Pipeline stages: bronze loads, silver refreshes, the gold indicator
table and the daily refresh that runs them in order."""
