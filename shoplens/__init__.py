"""shoplens: web-shop analytics on Spark DataFrames.

Sessions, pageviews, orders, items and refunds go in; a star schema with
marketing-channel attribution, reporting views and parameterised analyses
(bounce, funnels, A/B lift, cross-sell, repeat visits, cohorts, revenue
concentration) come out. Every analysis is a lazy ``DataFrame -> DataFrame``
function built from Spark's built-in expressions, so Catalyst plans it and the
cluster runs it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
