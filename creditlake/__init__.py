"""creditlake: loan-default analytics on Spark.

Raw loan CSV goes through bronze, silver and gold Parquet layers; a logistic
regression is fitted on gold and evaluated; every analysis the project needs
(confusion matrix, per-class report, ROC curve and AUC, ranked coefficients,
box-plot statistics, data-quality reports) is a Spark DataFrame computed on the
cluster, never a driver-side pandas or NumPy array.

Layout:

* ``functions``  column expressions (strict number parsing, array access, labels)
* ``sources``    readers and writers (CSV text lines, Parquet layers, sinks)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, encoding,
                 sampling, quantiles, evaluation, distributions, the model)
* ``plans``      end-to-end jobs over the loan tables (ETL layers, training,
                 publishing, scoring) and the per-question reports
* ``streaming``  incremental ingest of newly landed CSV files
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
