"""txnguard: Spark-native fraud detection over mobile-money transactions.

The package turns a transaction feed (a Kafka topic, or a CSV export of it)
into fraud alerts and per-minute metrics, stores them, and answers the
monitoring reports that a fraud team reads over the stored alerts.

Layout:

* ``sources``   - readers for the topic, the CSV export and the alert store
* ``functions`` - column expressions shared by the jobs (parsing, time, ids)
* ``operators`` - DataFrame -> DataFrame building blocks: the four fraud
  rules, metrics, storage checks, record encoding, reports and analytics
* ``sinks``     - table, JDBC and topic writers
* ``plans``     - bounded batch jobs and the ``(spark, folder)`` query set
* ``streaming`` - Structured Streaming jobs over the topic
"""

__version__ = "0.1.0"
