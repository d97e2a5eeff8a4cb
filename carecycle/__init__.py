"""carecycle: hospital revenue-cycle data pipelines on Apache Spark.

Raw EMR tables, claim files and code-set API responses of several hospitals
are landed to bronze, conformed into silver history tables (type 2, with
quarantine flags), published as a star schema in gold, and reported on
(charges, payments, receivables, coverage, data quality).

Every job is a function from DataFrames (or a data folder) to a DataFrame, so
Catalyst plans the whole job; nothing is collected to the driver except small
control data such as the load configuration.
"""

__version__ = "0.1.0"
