"""claimforge: medical-claims ETL and analytics on Apache Spark.

Raw claim deliveries are landed as text (bronze), cleaned and typed with one
current version per business key (silver), and shaped into a star schema of
claims, lines, diagnoses and member months (gold) that answers spending and
utilization questions.  Every transformation is a function from DataFrames to
a DataFrame built from Spark's own operators, so Catalyst plans the work and
it scales with the cluster.
"""

__version__ = "0.1.0"
