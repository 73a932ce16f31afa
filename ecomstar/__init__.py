"""ecomstar: an e-commerce order warehouse on Apache Spark.

Raw order, item, payment, feedback, user, seller and product tables are cleaned into an
intermediate layer, modelled as a star schema (five dimensions, a calendar, a clock and an
order-item fact) and queried for the metrics of a sales dashboard.  Every step is a function
from DataFrames to DataFrames, so Catalyst plans the whole pipeline and the work is spread over
the cluster.
"""

__version__ = "0.1.0"
