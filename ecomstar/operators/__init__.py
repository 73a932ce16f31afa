"""DataFrame-to-DataFrame operators of the warehouse: cleaning, dimensions, fact, checks and
analytics.  None of them triggers a Spark job by itself unless its docstring says so."""
