"""Statistical estimation on Spark DataFrames.

Operators take DataFrames and return DataFrames: moment summaries,
two-normal mixture and Student-t fits by expectation-maximisation, linear
and logistic regression, wild-bootstrap resampling, k-means, topic models,
per-group Bayesian posteriors, imputation and shortest running-sum runs.
Observations stay on the executors; only per-group parameter rows travel
to the driver between iterations.

Layout:

- ``sparkfit.sources``: table readers with declared schemas and sinks.
- ``sparkfit.functions``: column helpers, special functions, keyed random
  numbers and small dense linear algebra.
- ``sparkfit.operators``: the estimators, each a DataFrame-in,
  DataFrame-out function.
- ``sparkfit.plans``: named jobs that read the measurement tables, clean
  them and run the operators.
- ``sparkfit.streaming``: Structured Streaming versions of the cleaning and
  scoring jobs.
"""

__version__ = "0.1.0"
