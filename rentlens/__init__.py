"""rentlens: tenancy and rent-arrears analytics on Apache Spark.

The library turns a social landlord's housing extracts (tenancies, household
members, rent accounts, property attributes, and the rent ledger) into
analysis tables, arrears events, point-in-time household features and
arrears-risk classifiers.  Every step is a lazy DataFrame transformation or a
``pyspark.ml`` stage, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
