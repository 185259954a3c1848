"""End-to-end jobs over the loan tables.

* ``layers``       bronze, silver and gold builders and the layered run
* ``training``     one training run: fit, score, report, save and reload state
* ``record_jobs``  cleaning, sampling, medians and reports over loan records
* ``layer_jobs``   CSV parsing, layer builds, sinks and checks
* ``model_jobs``   training, explanation, publishing and scoring jobs
* ``score_jobs``   evaluation and exports of an exported scoring run

Every job takes the session and the folder holding the tables.
"""
