"""Derive transactions, dwellings, parcels and addresses from the register's lines."""
