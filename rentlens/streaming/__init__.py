"""Incremental maintenance of arrears tables from a streamed rent ledger."""
