"""gradewise: grade wine lab assays with a Spark ML classifier, end to end on Spark.

Subpackages:

* ``sources``: reading assay tables and raw export files, CSV export, model storage;
* ``functions``: column expressions (validity, quarantine reasons, UTC keys) and metric formulas;
* ``operators``: preparation, the three-stage model, metrics, profiles, deliveries;
* ``plans``: end-to-end jobs, reports over a folder of tables, the command line;
* ``streaming``: Structured Streaming jobs over incoming deliveries.
"""

__version__ = "0.1.0"
