"""Logical plans: typed silver tables, gold marts and the analyses built on them."""
