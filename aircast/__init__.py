"""aircast: distributed air-quality and weather forecasting on Spark.

Raw hourly pollutant exports, live measurement feeds and daily weather are
cleaned, rolled up to daily series per area, turned into lag / rolling /
seasonal features, and used to train, evaluate, explain and serve
multi-horizon regressors.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["session", "spec"]
