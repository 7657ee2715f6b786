"""Money-flow analytics on Spark.

Turns raw multi-currency payment data (transaction and fee sheets, counterparty
lists, company and corporate-group exports, exchange-rate feeds) into a
reconciled, GBP-priced money-flow network: priced facts with a quarantine,
an entity dimension, a monthly directed money-flow fact, and node and edge
tables that slice by period and drill from group to company.

Every stage is a plain function from DataFrames to DataFrames; the build in
``tideway.plans`` composes them and writes the warehouse layers.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
