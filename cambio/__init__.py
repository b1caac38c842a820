"""cambio: a PySpark engine that ingests, cleans, stores and reports on currency and
crypto quotes.

Landed JSON payloads become quote records, records are deduplicated, validated and
enriched, new keys are appended to a history table, and reports run over that history.
Every step is a ``DataFrame -> DataFrame`` function so that Catalyst plans the whole job.
"""

__all__ = ["settings", "schemas"]
