"""ddtledger: turn delivery-note documents into a clean, auditable ledger on Spark.

The library reads inbox files of delivery notes (DDT), extracts typed fields from each
page, corrects misread plates against the fleet, rejects duplicates, quarantines and
repairs incomplete records, audits document numbering for gaps, keeps an issue log and
writes monthly and per-vehicle reports.  Every step is a function from DataFrames to a
DataFrame, so batch runs and Structured Streaming runs share the same plan.

Layout:

* ``sources``   - reading the inbox and the stored tables; the table store and its writers.
* ``functions`` - ``Column`` helpers: patterns, parsing, issue texts, display formats.
* ``operators`` - the relational building blocks (extraction, plates, dedup, gaps, ...).
* ``plans``     - whole jobs composed from operators (the recording pass and the audits).
* ``streaming`` - the incremental, restartable inbox consumer.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
