"""Cohort clustering and player analytics on Spark DataFrames.

The library loads box-score and season tables, splits players into cohorts,
builds per-player profiles, clusters them with k-means, scores one cohort
against another's clusters, ranks clusters into named tiers and measures how
well clusters agree with known groups. Every step is a DataFrame plan that
Spark distributes; only model parameters (a few centres) reach the driver.
"""

__version__ = "0.1.0"
