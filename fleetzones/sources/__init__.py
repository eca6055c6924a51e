"""Readers with declared schemas: ping feeds, zone table, stored results, text inputs, JDBC."""
