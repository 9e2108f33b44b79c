"""starmill: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleaned and
reconciled into a silver layer, and integrated into a gold star schema
(customer and product dimensions around a sales fact).  On top of the star
sit data-quality checks, exploratory measures, trend and segmentation
analyses, and per-customer and per-product reports.  Every step is a lazy
DataFrame transformation; only the pipeline and the materialised star write.
"""

__version__ = "0.1.0"
