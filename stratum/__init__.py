"""stratum: a layered (bronze, silver, gold) web-shop analytics pipeline on PySpark.

Raw click/purchase events and CSV customer/order feeds land in bronze tables,
are typed and deduplicated into silver tables, and are aggregated into gold
marts, with data-quality assertions on every refresh.  Everything is expressed
with DataFrames and Spark SQL so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
