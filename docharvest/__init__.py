"""docharvest: turn archives of portal report pages and mailbox exports into
clean, date-partitioned listing tables and login-link tables with Spark."""

__version__ = "0.1.0"
