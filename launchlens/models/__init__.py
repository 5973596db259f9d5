"""Statistical and machine learning models of launches.

Computations over ads and days run on Spark. The driver collects only model parameters and summaries
whose size is constant or grows with the square root of the row count.
"""
