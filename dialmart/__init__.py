"""dialmart: a Spark-native data mart for bank telemarketing campaigns.

From a raw feed of customer contacts the library validates and stages the
records, segments customers by demographics and credit risk, measures
conversion and estimated return per campaign cell (attempt count, channel,
season, weekday), and publishes a scored segment dimension and a
contact-by-campaign KPI fact.  Every step is a DataFrame transformation made of
Spark's built-in functions, so Catalyst plans and distributes the work.

Packages:

* ``functions``  per-row Column rules (segments, campaign features, scores,
  exact rounding)
* ``sources``    reading, loading and publishing tables; parsing delivered
  contact files
* ``operators``  staging, data-quality checks, profiling, aggregations, the
  contact-by-cell matrix, record versioning
* ``plans``      the composed models and runnable jobs
* ``streaming``  incremental versions of the campaign metrics and file ingest
"""

__version__ = "0.1.0"
