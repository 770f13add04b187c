"""ledgermatch: portfolio reconciliation and valuation on Spark.

The library compares book positions with custodian positions, tracks breaks
from day to day, rolls break counts up an account hierarchy, audits mapped
transactions, flattens landed analytics reports, compares NAV histories
across environments and values cash and security transfers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst can prune, push down and plan the whole job.
Jobs that read a folder of tables live in :mod:`ledgermatch.plans`.
"""

__version__ = "0.1.0"
