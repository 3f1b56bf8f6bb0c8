"""kirana: cleaning and analytics for marketplace order data on Apache Spark.

The package turns raw order rows (mixed date formats, priced text, misspelt
cities and categories, repeated records) into a typed, de-duplicated table and
answers the business questions asked of it: revenue and seasonality, category
and product performance, customer value, delivery, returns and payments.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
native expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
