"""shelfspark: retail catalog analytics on Spark DataFrames.

Loads scraped lingerie listings, removes copies, expands size lists,
normalises and groups sizes, maps brand aliases, classifies products and
colours with ordered rule tables, grades stock availability, and publishes
a star schema with repeatable keys plus reports over it.  Everything runs as
built-in Spark expressions, joins, aggregates and windows.
"""

__version__ = "0.1.0"
