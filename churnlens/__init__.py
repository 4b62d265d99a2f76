"""churnlens: customer churn analytics on Apache Spark.

Loads and validates the retail-bank base tables (customers, accounts,
transactions, logins and disputes), derives the 30-day behavioural feature
mart with its inactivity label, trains and evaluates a logistic-regression
churn model with Spark MLlib, scores customers in batches or from a request
stream, maintains the keyed score table by upsert, and reports on score
quality, risk and drift.  Every job is a DataFrame plan; only scalars and
model coefficients reach the Spark driver.
"""

__version__ = "0.1.0"
