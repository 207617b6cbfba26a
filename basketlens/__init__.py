"""basketlens: customer retention analytics for marketplace order exports, on Spark.

The package turns five exported tables (customer records, order export rows,
order lines, reviews and the product catalogue) into data-quality checks,
lifetime and repeat-purchase metrics, recency-frequency-monetary scores and
segments, churn views and a published per-person summary.

Layout:

* ``sources``   - declared schemas, table loading, quarantine and the
  current-orders upsert.
* ``functions`` - column-level helpers: exact rounding, text normalisation and
  the classification rules (segments, churn status, delivery buckets).
* ``operators`` - reusable DataFrame operators: latest version per key, exact
  distributed tiles, skew-safe sequence numbering, shares, top-k and
  approximate summaries.
* ``plans``     - the analyses themselves, each a function of a table bundle.
* ``streaming`` - Structured Streaming versions of the live counters.
* ``jobs``      - entry points of the form ``job(spark, source)`` that read the
  tables stored under ``source`` and return the result DataFrame.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
