"""geotrace: human-mobility analytics on Spark DataFrames.

Raw mobile-network logs and call records become clean, pseudonymised
trajectories, and trajectories become stays, origin-destination flows,
homes, midpoints and radii of gyration.  Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst plans
and optimises the whole chain.
"""

__version__ = "0.1.0"
