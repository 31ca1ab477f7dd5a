"""Audits that reconcile reported sales by identifying filtered, duplicated and unmatched rows."""
