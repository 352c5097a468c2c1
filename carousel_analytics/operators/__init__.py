"""Relational building blocks of the feature table: window filters, the pay attribution and
label joins, and the history aggregations."""
