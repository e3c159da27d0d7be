"""Readers for the three source systems' tables, their CSV extracts and the ledger's change feed."""
