"""Master-data reconciliation on Spark: ledgers, addresses, directories and database logins."""

__version__ = "0.1.0"
