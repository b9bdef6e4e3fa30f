"""panelcast: weekly price-panel cleaning and forecasting on Apache Spark.

Raw price feeds become weekly panels, revised deliveries are merged, gaps are
filled from the nearest region and by interpolation in time, lag features are
built, and a recency-weighted boosted-tree model is blended with a momentum
forecast. Every step is a DataFrame operator, so the same code runs on a laptop
and on a cluster.
"""

from panelcast.config import ForecastConfig, DEFAULT_CONFIG

__all__ = ["ForecastConfig", "DEFAULT_CONFIG"]
