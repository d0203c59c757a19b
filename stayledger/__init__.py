"""Short-term rental analytics on PySpark.

Dated CSV feeds of listings, guest reviews and licence registrations are loaded, cleaned and scored
into bronze, silver and gold tables, from which the reports, models and streams are built.
"""

__version__ = "0.1.0"
