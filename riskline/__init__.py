"""riskline: credit-risk analytics on Spark.

Turns raw mobile-money transaction tables into customer risk scores: profiling,
calendar and customer features, recency/frequency/monetary segmentation with a
proxy risk label, imputation and encoding (including weight of evidence),
leakage audits, model tuning and comparison, and batch or streaming scoring.

Sub-packages:

* ``sources``   - declared schemas, table readers and writers, model storage.
* ``functions`` - column expressions (time parsing, NaN handling, safe statistics,
  scoring-request rules).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``models``    - Spark ML estimators, tuning and persistence.
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
